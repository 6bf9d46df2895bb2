-- After the last load, the current records with the loads that brought their key and their row.
WITH loaded AS (
    SELECT *, CASE WHEN updated_at >= DATE '2026-04-01' THEN 3 WHEN updated_at >= DATE '2026-01-01' THEN 2
                   ELSE 1 END AS load_number
    FROM assignment_versions
    WHERE active
)
SELECT employee_id, certification_id, training_item_id, revision_date, updated_at, training_due_at, completed_at,
       renewal_due_at, normalized_compliance_status, days_until_due,
       min(load_number) OVER same_key AS first_load, load_number AS winning_load
FROM loaded
WINDOW same_key AS (PARTITION BY employee_id, certification_id, training_item_id)
QUALIFY precedence = min(precedence) OVER same_key
