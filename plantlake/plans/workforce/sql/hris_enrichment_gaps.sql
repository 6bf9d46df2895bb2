-- Reported employees without a name or a manager.
SELECT *
FROM (
    SELECT employee_id, site_code,
           CASE WHEN employee_name = '' THEN 'empty_name'
                WHEN employee_name IS NOT NULL THEN if(coalesce(manager_name, '') = '', 'no_manager', NULL)
                WHEN employee_id IN (SELECT employee_network_id FROM hris_worker_profile) THEN 'no_eligible_record'
                WHEN employee_id IN (SELECT trim(employee_network_id, ' ') FROM hris_worker_profile) THEN 'padded_id'
                ELSE 'no_record' END AS reason,
           affected_rows
    FROM (SELECT employee_id, site_code, count(*) AS affected_rows FROM current_records WHERE in_scope GROUP BY ALL)
    LEFT JOIN worker_directory USING (employee_id)
)
WHERE reason IS NOT NULL
