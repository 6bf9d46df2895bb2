-- Each stage's overrun of its median, within and beyond its float.
WITH stages AS (
    SELECT batch_id, step, line, date_diff('second', start_time, end_time)::DOUBLE AS duration,
           median(duration) OVER (PARTITION BY line, step) AS baseline_seconds
    FROM batch_stage_durations
    WHERE step LIKE 'STAGE%' AND quality = 'ok'
), floats AS (
    SELECT *, max(baseline_seconds) OVER (PARTITION BY line) - baseline_seconds AS float_seconds,
           greatest(duration - baseline_seconds, 0) AS overrun
    FROM stages
)
SELECT batch_id, step, line, baseline_seconds, float_seconds, least(overrun, float_seconds) AS float_taken_seconds,
       greatest(overrun - float_seconds, 0) AS float_overspent_seconds
FROM floats
