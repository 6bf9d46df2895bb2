-- Sum of the mean plausible hours of each stage's micro steps, cleaning left out.
SELECT line, step, sum(mean_hours) AS avg_hours, count(mean_hours) AS micro_steps,
       sum(usable)::BIGINT AS usable_rows, sum(outliers)::BIGINT AS outlier_rows
FROM (
    SELECT line, step, micro_step, avg(hours) FILTER (hours BETWEEN 0 AND 150) AS mean_hours,
           count(*) FILTER (hours BETWEEN 0 AND 150) AS usable, count(*) FILTER (hours < 0 OR hours > 150) AS outliers
    FROM batch_step_fact
    WHERE step_type <> 'cleaning'
    GROUP BY ALL
)
GROUP BY ALL
HAVING usable_rows > 0
