-- The status columns of the current records.
SELECT employee_id, certification_id, training_item_id, renewal_due_at, renewal_due_display,
       source_system_compliance_status, normalized_compliance_status, days_until_due, assignment_due_date_display
FROM current_records
