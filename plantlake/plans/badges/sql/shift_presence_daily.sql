-- Reliable sessions per begin date and shift.
SELECT begin_session_time::DATE AS shift_date, shift, count(*) AS session_count,
       count(DISTINCT anon_employee_key) AS headcount, sum(session_duration_hours) AS total_hours,
       avg(session_duration_hours) AS avg_hours, count(minor_shift) AS spillover_sessions
FROM badge_activity_sessions
WHERE data_quality_flag = 0
GROUP BY ALL
