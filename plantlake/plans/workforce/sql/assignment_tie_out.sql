-- The fate of every source row.
WITH judged AS (
    SELECT *, CASE WHEN NOT active THEN 'inactive' WHEN assigned_by_type = 'USER' THEN 'self_assigned'
                   WHEN assigned_by_type IS NULL THEN 'no_assigner' WHEN p.employee_id IS NULL THEN 'unknown_employee'
                   WHEN c.revision_date IS NULL THEN 'unknown_item' END AS dropped
    FROM all_assignments
    LEFT JOIN employee_profile p USING (employee_id)
    LEFT JOIN training_item_catalog c USING (training_item_type, training_item_id, revision_date)
), outcomes AS (
    SELECT site_code,
           CASE WHEN dropped IS NOT NULL THEN dropped
                WHEN row_number() OVER (PARTITION BY dropped, employee_id, certification_id, training_item_id) > 1
                THEN 'superseded'
                WHEN site_code NOT LIKE 'REGION_EXCLUDED_%' THEN 'reported' ELSE 'out_of_scope' END AS outcome
    FROM judged
)
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
