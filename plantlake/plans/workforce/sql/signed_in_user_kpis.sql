-- The headline measures over the employees whom each role shows each worker who can sign in.
WITH staff AS (
    SELECT employee_id, site_code, in_scope, count(*) AS records, count(DISTINCT training_item_id) AS pairs,
           count(DISTINCT training_item_id) FILTER (NOT is_qualified) AS open_pairs, bool_or(is_overdue) AS late
    FROM current_records
    GROUP BY ALL
), viewers AS (
    SELECT employee_id, unnest(['directs', 'site', 'global', 'admin']) AS access_role,
           work_email AS principal, site_code
    FROM worker_directory LEFT JOIN employee_profile USING (employee_id)
    WHERE work_email IS NOT NULL
)
SELECT me.employee_id, access_role, principal, coalesce(sum(records), 0)::BIGINT AS row_count,
       coalesce(sum(records) FILTER (principal IN (work_email, manager_email)), 0)::BIGINT AS team_rows,
       coalesce(sum(pairs), 0)::BIGINT AS pair_count, coalesce(sum(pairs - open_pairs), 0)::BIGINT AS qualified_pairs,
       100 * qualified_pairs / nullif(pair_count, 0) AS pct_pairs_qualified,
       count(records) AS employee_count, count(*) FILTER (late) AS employees_overdue,
       count(*) FILTER (open_pairs = 0) AS employees_fully_qualified,
       100 * employees_fully_qualified / nullif(employee_count, 0) AS pct_fully_qualified
FROM viewers me
LEFT JOIN (SELECT * FROM staff LEFT JOIN worker_directory USING (employee_id)) seen
  ON CASE access_role WHEN 'directs' THEN in_scope AND principal IN (work_email, manager_email)
                      WHEN 'site' THEN in_scope AND seen.site_code = me.site_code
                      WHEN 'global' THEN in_scope ELSE true END
GROUP BY 1, 2, 3
