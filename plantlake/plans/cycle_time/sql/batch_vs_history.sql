-- Each plausible step beside the overall mean and the mean of its line's strictly earlier lots.
SELECT batch_id, step, line, hours, avg(hours) OVER (PARTITION BY step) AS step_avg_hours,
       hours - step_avg_hours AS difference_hours,
       count(*) OVER earlier AS prior_lots, avg(hours) OVER earlier AS prior_avg_hours
FROM batch_stage_durations
WHERE quality = 'ok'
WINDOW earlier AS (
    PARTITION BY line, step ORDER BY epoch_us(start_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
