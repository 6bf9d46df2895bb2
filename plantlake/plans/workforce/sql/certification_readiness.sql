-- Each employee's certifications against every item that they require.
WITH required AS (
    SELECT DISTINCT certification_id, training_item_id
    FROM (SELECT certification_id, unnest(training_map, recursive := true) FROM certification_catalog)
), held AS (
    SELECT DISTINCT employee_id, certification_id FROM current_records WHERE in_scope AND certification_id IS NOT NULL
)
SELECT employee_id, certification_id, count(training_item_id) AS required_items,
       count(*) FILTER (is_qualified) AS qualified_items, required_items - count(is_qualified) AS unassigned_items,
       (required_items > 0 AND qualified_items = required_items)::INT AS certified,
       if(certified = 1, min(renewal_due_at), NULL) AS expires_on
FROM held
LEFT JOIN required USING (certification_id)
LEFT JOIN current_records USING (employee_id, certification_id, training_item_id)
GROUP BY 1, 2
