-- Normalized events of all years.
WITH ruled AS (
    SELECT *, CASE WHEN batch_id LIKE 'BATCH_CAMPAIGN_%' AND action_path LIKE '%:1-2\%' THEN 1
                   WHEN batch_id LIKE 'BATCH_CAMPAIGN_%' AND action_path LIKE '%:1-1\%' THEN 2
                   WHEN batch_id LIKE 'BATCH_A_%' AND action_path LIKE '%PROCESS_STAGE_C_HARVEST%'
                        AND (event_description LIKE 'PROMPT_INTER_LOT_RINSE_SELECT%'
                             OR event_description LIKE 'PROMPT_PLATFORM_CLEAR_BEFORE_CLOSE%') THEN 3
                   ELSE 0 END AS rewrite_rule,
              CASE rewrite_rule WHEN 1 THEN 'B' WHEN 2 THEN 'A' WHEN 3 THEN 'B' END AS letter
    FROM manufacturing_event_log
    WHERE regexp_matches(action_path, '[1-9]\\$') AND NOT starts_with(equipment_unit, 'NULL')
)
SELECT coalesce(left(batch_id, 8) || letter || regexp_extract(batch_id, '[0-9]*$'), batch_id) AS batch_id,
       ruled.batch_id AS raw_batch_id, rewrite_rule, event_time, event_description, action_path, equipment_unit
FROM ruled
