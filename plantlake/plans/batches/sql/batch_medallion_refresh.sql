-- After the last load, the stored table equals a full build, with the loads that brought each batch.
WITH loads AS (
    SELECT e.batch_id, 1 + (loaded_at >= DATE '2026-03-01')::INT + (loaded_at >= DATE '2026-04-01')::INT AS load_number
    FROM batch_events_normalized e
    JOIN manufacturing_event_log l
      ON (e.raw_batch_id, e.event_time, e.event_description, e.action_path, e.equipment_unit)
         IS NOT DISTINCT FROM (l.batch_id, l.event_time, l.event_description, l.action_path, l.equipment_unit)
)
SELECT g.*, min(load_number) AS first_load, max(load_number) AS last_load
FROM batch_process_times_gold g JOIN loads ON g.batch_id IS NOT DISTINCT FROM loads.batch_id
GROUP BY ALL
