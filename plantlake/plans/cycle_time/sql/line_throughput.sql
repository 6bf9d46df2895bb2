-- Each line's slowest stage, the mean gap between its starts, and the yearly volume.
WITH stages AS (
    SELECT *, date_diff('microsecond', lag(start_time) OVER (PARTITION BY line, step ORDER BY start_time), start_time)
                  / 3600e6 AS gap
    FROM batch_stage_durations
    WHERE step LIKE 'STAGE%'
)
SELECT line, step AS constraint_step, avg(hours) FILTER (quality = 'ok') AS constraint_hours,
       count(start_time) AS start_count, avg(gap) AS pitch_hours,
       (SELECT avg(batch_volume_liters) FROM lot_master m WHERE m.line = stages.line) AS avg_volume_liters,
       168 / nullif(avg(gap), 0) * 52.177
           * (SELECT avg(batch_volume_liters) FROM lot_master m WHERE m.line = stages.line) AS annual_liters
FROM stages
GROUP BY line, step
HAVING constraint_hours IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line ORDER BY round(constraint_hours, 10) DESC, step) = 1
