-- Busy time per unit and shift: the stretches between consecutive edges during which some run is open.
WITH pieces AS (
    SELECT *, greatest(date_trunc('second', run_start), shift_start) AS opens,
           least(date_trunc('second', run_end), shift_end) AS closes
    FROM phase_run_intervals JOIN roster_shifts ON run_start < shift_end AND date_trunc('second', run_end) > shift_start
    WHERE duration_seconds BETWEEN 1 AND 540000
), edges AS (
    SELECT *, unnest([opens, closes]) AS edge, unnest([1, -1]) AS change FROM pieces
), stretches AS (
    SELECT *, sum(change) OVER by_time AS open_runs, date_diff('second', edge, lead(edge) OVER by_time) AS stretch
    FROM edges
    WINDOW by_time AS (PARTITION BY equipment_unit, shift_start ORDER BY edge)
)
SELECT equipment_unit, shift_start, shift, (sum(stretch) FILTER (open_runs > 0))::BIGINT AS busy_seconds,
       busy_seconds / date_diff('second', shift_start, shift_end) AS utilization,
       count(DISTINCT batch_id) AS batch_count
FROM stretches
GROUP BY equipment_unit, shift_start, shift, shift_end
