-- Today's records judged again at each of the last twelve month ends.
WITH replayed AS (
    SELECT month_end, site_code, employee_id,
           CASE WHEN completed_at IS NULL OR completed_at > month_end
                THEN if(training_due_at <= month_end, 'late', 'open')
                WHEN renewal_due_at < month_end THEN 'lapsed' WHEN renewal_due_at <= month_end + 90 THEN 'soon'
                ELSE 'held' END AS status
    FROM current_records
    JOIN (SELECT last_day(unnest(range(DATE '2025-04-01', DATE '2026-04-01', INTERVAL 1 MONTH))) AS month_end)
      ON assigned_at <= month_end
    WHERE in_scope
)
SELECT month_end, site_code, count(*) AS row_count, count(*) FILTER (status = 'held') AS qualified,
       count(*) FILTER (status = 'soon') AS renewal_due_soon, count(*) FILTER (status = 'open') AS not_yet_qualified,
       count(*) FILTER (status = 'late') AS overdue, count(*) FILTER (status = 'lapsed') AS renewal_overdue,
       count(DISTINCT employee_id) FILTER (status IN ('late', 'lapsed')) AS employees_overdue
FROM replayed
GROUP BY ALL
