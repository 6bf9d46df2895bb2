-- The records that each role shows each worker who can sign in.
SELECT employee_id, work_email AS principal,
       (SELECT count(*) FROM current_records JOIN worker_directory seen USING (employee_id)
        WHERE in_scope AND me.work_email IN (seen.work_email, seen.manager_email)) AS directs_rows,
       (SELECT count(*) FROM current_records r WHERE in_scope AND r.site_code = p.site_code) AS site_rows,
       (SELECT count(*) FROM current_records WHERE in_scope) AS global_rows,
       (SELECT count(*) FROM current_records) AS admin_rows
FROM worker_directory me LEFT JOIN employee_profile p USING (employee_id)
WHERE work_email IS NOT NULL
