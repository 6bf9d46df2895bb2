-- Records per site, with the table in which they are stored.
SELECT site_code, if(in_scope, 'reporting', 'audit_only') AS scope, count(*) AS row_count,
       count(DISTINCT employee_id) AS employee_count, count(*) FILTER (employee_name <> 'Missing') AS named_rows
FROM current_records LEFT JOIN worker_directory USING (employee_id)
GROUP BY ALL
