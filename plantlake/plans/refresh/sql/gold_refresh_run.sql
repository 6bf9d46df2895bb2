-- Rows, subjects and rows that need attention in each gold product.
SELECT product, TIMESTAMP '2026-04-15 12:00' AS as_of, row_count, subject_count, attention_rows
FROM (
    SELECT 'badge_pathing_points', count(*), count(DISTINCT anon_employee_key), count(*) FILTER (has_coordinates = 0)
    FROM badge_pathing_points
    UNION ALL
    SELECT 'badge_activity_sessions', count(*), count(DISTINCT anon_employee_key),
           count(*) FILTER (data_quality_flag = 1)
    FROM badge_activity_sessions
    UNION ALL
    SELECT 'batch_process_times_gold', count(*), count(DISTINCT batch_id), count(*) FILTER (process_start_time IS NULL)
    FROM batch_process_times_gold
    UNION ALL
    SELECT 'workforce_qualification_gold', count(*), count(DISTINCT employee_id),
           count(*) FILTER (normalized_compliance_status LIKE '%Overdue')
    FROM workforce_qualification_gold
) products(product, row_count, subject_count, attention_rows)
