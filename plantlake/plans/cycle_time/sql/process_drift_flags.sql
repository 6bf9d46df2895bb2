-- Stages from March on against the mean and deviation of their line's earlier ones.
WITH stages AS (
    SELECT *, avg(hours) OVER recent AS rolling_mean, count(*) OVER recent AS averaged
    FROM batch_stage_durations
    WHERE step LIKE 'STAGE%' AND quality = 'ok'
    WINDOW recent AS (PARTITION BY line, step ORDER BY start_time, batch_id ROWS 4 PRECEDING)
), baselines AS (
    SELECT line, step, avg(hours) AS baseline_mean, stddev_samp(hours) AS baseline_sd
    FROM stages
    WHERE start_time < DATE '2026-03-01'
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT batch_id, step, line, hours, baseline_mean, baseline_sd, rolling_mean,
       (abs(hours - baseline_mean) > 3 * baseline_sd + 1e-12)::INT AS special_cause_flag,
       (abs(rolling_mean - baseline_mean) > 3 * baseline_sd / sqrt(averaged) + 1e-12)::INT AS drift_flag
FROM stages LEFT JOIN baselines USING (line, step)
WHERE start_time >= DATE '2026-03-01'
