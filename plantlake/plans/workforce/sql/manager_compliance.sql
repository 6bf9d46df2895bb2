-- Each manager's team at each site, with its most overdue record.
WITH teams AS (
    SELECT site_code, coalesce(w.manager_name, 'Missing') AS manager_name,
           count(DISTINCT employee_id) AS employee_count,
           count(DISTINCT employee_id) FILTER (is_overdue) AS employees_overdue, count(*) AS row_count,
           count(*) FILTER (is_overdue) AS overdue_rows,
           count(*) FILTER (normalized_compliance_status LIKE '%Soon') AS due_soon_rows,
           100 * avg(is_qualified::INT) AS pct_qualified,
           min({'late_by': days_until_due, 'who': employee_id, 'item': training_item_id}) FILTER (is_overdue) AS worst
    FROM current_records LEFT JOIN worker_directory w USING (employee_id)
    WHERE in_scope
    GROUP BY 1, 2
)
SELECT * EXCLUDE (worst),
       worst.who AS worst_employee_id, worst.item AS worst_item_id, worst.late_by AS worst_days_until_due
FROM teams
