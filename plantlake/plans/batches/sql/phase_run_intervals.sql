-- Runs of each phase; a start after a completion opens the next.
WITH states AS (
    SELECT *, starts_with(event_description, 'STATE_COMPLETE') AS done
    FROM batch_events_normalized
    WHERE batch_id IS NOT NULL AND regexp_matches(event_description, '^STATE_(RUNNING|COMPLETE)')
), marked AS (
    SELECT *, row_number() OVER phase AS place, lag(done) OVER phase AS was_done
    FROM states
    WINDOW phase AS (PARTITION BY batch_id, action_path, equipment_unit ORDER BY event_time, done)
), numbered AS (
    SELECT *, count(*) FILTER (place = 1 OR (was_done AND NOT done))
                  OVER (PARTITION BY batch_id, action_path, equipment_unit ORDER BY place) AS run_number
    FROM marked
)
SELECT batch_id, action_path, equipment_unit, run_number,
       min(event_time) FILTER (NOT done) AS run_start, max(event_time) FILTER (done) AS run_end,
       date_diff('second', run_start, run_end) AS duration_seconds, count(*) AS event_count
FROM numbered
GROUP BY 1, 2, 3, 4
