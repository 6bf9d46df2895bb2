-- Plausible micro-step hours by starting week, unit and lot type.
SELECT week_start, start_unit, lot_type, step, micro_step, count(*) AS lot_count, sum(hours) AS total_hours,
       avg(hours) AS avg_hours, min(hours) AS min_hours, max(hours) AS max_hours
FROM batch_step_fact JOIN lot_master USING (batch_id)
WHERE hours BETWEEN 0 AND 150
GROUP BY ALL
