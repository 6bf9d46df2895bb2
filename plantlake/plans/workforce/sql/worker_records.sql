-- The winning eligible HR row per worker and record time, cleaned.
SELECT employee_network_id AS employee_id,
       trim(replace(replace(COLUMNS('_name$'), '[Confidential]', ''), '(On Leave)', ''), ' '),
       nullif(lower(trim(COLUMNS('_email$'), ' ')), ''),
       coalesce(updated_at, loaded_at) AS record_time
FROM hris_worker_profile h
WHERE active_employee_flag = 'Y' AND trim(employee_network_id, ' ') <> '' AND trim(h.employee_name, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY employee_network_id, record_time
    ORDER BY loaded_at DESC, h.employee_name DESC, h.manager_name DESC NULLS LAST,
             h.work_email DESC NULLS LAST, h.manager_email DESC NULLS LAST) = 1
