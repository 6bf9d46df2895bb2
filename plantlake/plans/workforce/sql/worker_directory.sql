-- Each worker's latest record.
SELECT * FROM worker_records QUALIFY record_time = max(record_time) OVER (PARTITION BY employee_id)
