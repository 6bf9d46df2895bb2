-- The winning active version per employee, certification and item, at all sites.
SELECT *
FROM assignment_versions
WHERE active
QUALIFY precedence = min(precedence) OVER (PARTITION BY employee_id, certification_id, training_item_id)
