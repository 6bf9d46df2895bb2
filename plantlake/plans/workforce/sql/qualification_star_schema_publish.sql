-- What each user sees of their own and their direct reports' records, by site and due month.
WITH visible AS (
    SELECT DISTINCT employee_id, unnest([work_email, manager_email]) AS principal FROM worker_directory
)
SELECT principal, site_code, date_trunc('month', DATE '2026-04-15' + days_until_due::INT)::DATE AS month_start,
       count(*) AS row_count, count(DISTINCT employee_id) AS employee_count,
       count(*) FILTER (normalized_compliance_status IN ('Overdue', 'Renewal Overdue')) AS overdue_rows
FROM workforce_qualification_gold JOIN visible USING (employee_id)
WHERE principal IS NOT NULL
GROUP BY ALL
