-- The assignment columns of the current records.
SELECT employee_id, certification_id, training_item_id, training_item_type, revision_date, revision_number,
       revision_number_numeric, site_code, job_title, assigned_by_type, assigned_by_user, assignment_type,
       assigned_at, training_due_at, completed_at, completion_status_id, updated_at, renewal_interval
FROM current_records
