-- Every renewal date of the next two years per site and month.
WITH due AS (
    SELECT *, unnest(range(greatest(renewal_due_at, today) - today, DATE '2028-04-15' - today,
                           if(renewal_days = 0, 1000, renewal_days)))::INT AS days_ahead
    FROM current_records
    WHERE in_scope AND renewal_due_at IS NOT NULL
)
SELECT site_code, date_trunc('month', today + days_ahead)::DATE AS month_start, count(*) AS renewals,
       count(*) FILTER (days_ahead = 0 AND renewal_due_at < today) AS backlog_renewals,
       count(DISTINCT employee_id) AS employee_count
FROM due
GROUP BY ALL
