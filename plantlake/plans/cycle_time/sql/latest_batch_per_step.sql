-- The lot that last began each stage of each line in the 72 hours before the reporting time.
SELECT line, step, batch_id, start_time, coalesce(end_time > TIMESTAMP '2026-04-15 12:00', true)::INT AS in_progress,
       if(in_progress = 1, date_diff('microsecond', start_time, TIMESTAMP '2026-04-15 12:00') / 3600e6, hours)
           AS elapsed_hours,
       (SELECT w.hours FROM batch_stage_durations w
        WHERE w.batch_id = s.batch_id AND w.step LIKE '%_TO_' || right(s.step, 1)) AS wait_hours,
       (SELECT max(float_seconds) FROM batch_float f WHERE f.line = s.line AND f.step = s.step) AS float_seconds
FROM batch_stage_durations s
WHERE step LIKE 'STAGE%' AND start_time BETWEEN TIMESTAMP '2026-04-12 12:00' AND TIMESTAMP '2026-04-15 12:00'
QUALIFY row_number() OVER (PARTITION BY line, step ORDER BY start_time DESC, batch_id DESC) = 1
