-- Reliable sessions by shift and by the training standing of their people.
WITH standings AS (
    SELECT upper(sha256(upper(trim(left(employee_id, 50), ' ')))) AS anon_employee_key,
           CASE WHEN bool_or(is_overdue) THEN 'overdue' WHEN bool_and(is_qualified) THEN 'qualified'
                ELSE 'in_training' END AS known_standing
    FROM current_records
    WHERE in_scope
    GROUP BY 1
)
SELECT shift, coalesce(known_standing, 'unknown') AS standing, count(DISTINCT anon_employee_key) AS headcount,
       count(*) AS session_count, sum(session_duration_hours) AS total_hours,
       total_hours / sum(total_hours) OVER (PARTITION BY shift) AS share_of_shift
FROM badge_activity_sessions LEFT JOIN standings USING (anon_employee_key)
WHERE data_quality_flag = 0
GROUP BY 1, 2
