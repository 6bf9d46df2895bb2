-- Median hours of the steps for which no delay was reported.
WITH steps AS (
    SELECT *, EXISTS (SELECT 1 FROM delay_unification WHERE batch_id = s.batch_id AND step = s.step) AS was_delayed
    FROM batch_stage_durations s
    WHERE quality = 'ok'
), medians AS (
    SELECT line, step, count(*) FILTER (NOT was_delayed) AS undelayed_lots,
           count(*) FILTER (was_delayed) AS delayed_lots,
           median(hours) FILTER (NOT was_delayed) AS median_hours
    FROM steps
    GROUP BY ALL
)
SELECT *, if(count(median_hours) OVER whole = 5, sum(median_hours) OVER whole, NULL) AS critical_path_hours
FROM medians
WINDOW whole AS (PARTITION BY line)
