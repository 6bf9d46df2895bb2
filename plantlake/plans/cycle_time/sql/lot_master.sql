-- Batches with an id and a start.
WITH lots AS (
    SELECT g.*, (SELECT min(equipment_unit) FROM milestone_matches m
                 WHERE m.batch_id = g.batch_id AND milestone = 'process_start_time'
                   AND event_time = process_start_time) AS start_unit
    FROM batch_process_times_gold g
    WHERE batch_id IS NOT NULL AND process_start_time IS NOT NULL
)
SELECT batch_id,
       CASE WHEN starts_with(batch_id, 'BATCH_CA') THEN 'campaign'
            WHEN starts_with(batch_id, 'BATCH_A_') THEN 'double' ELSE 'single' END AS lot_type,
       split_part(start_unit, '-', 1) AS line, start_unit, process_start_time,
       isoyear(process_start_time)::INT AS iso_year, week(process_start_time)::INT AS iso_week,
       date_trunc('week', process_start_time)::DATE AS week_start, batch_volume_liters, stage_b_recipe_variant,
       date_diff('microsecond', process_start_time, stage_c_weighing_end) / 3600e6 AS cycle_hours
FROM lots
