-- Percentiles of each micro step's plausible hours.
SELECT step, micro_step, count(*) AS lot_count, quantile_cont(hours, 0.2) AS p20_hours,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.8) AS p80_hours,
       p80_hours - p20_hours AS spread_hours
FROM batch_step_fact
WHERE hours BETWEEN 0 AND 150
GROUP BY 1, 2
