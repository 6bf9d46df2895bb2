-- One record per assigned revision, with fallback due dates and a date shown for all open training.
SELECT employee_id, certification_id, training_item_type, training_item_id, revision_date,
       coalesce(v.training_due_at, due_at) AS training_due_at, completed_at, renewal_due_at,
       if(completed_at > coalesce(v.training_due_at, due_at), 'Completed Late', v.source_system_compliance_status)
           AS source_system_compliance_status,
       normalized_compliance_status, days_until_due,
       if(completed_at IS NULL, due_at, v.assignment_due_date_display) AS assignment_due_date_display
FROM assignment_versions v
WHERE active AND in_scope
QUALIFY precedence = min(precedence) OVER (
    PARTITION BY employee_id, certification_id, training_item_type, training_item_id, revision_date)
