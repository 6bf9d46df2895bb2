-- Each anonymous person's weeks.
WITH sessions AS (
    SELECT *, date_trunc('week', begin_session_time)::DATE AS week_start,
           lag(end_session_time) OVER (PARTITION BY anon_employee_key ORDER BY begin_session_time) AS previous_end,
           count(*) OVER (PARTITION BY anon_employee_key, week_start, shift) AS same_shift
    FROM badge_activity_sessions
    WHERE data_quality_flag = 0
)
SELECT anon_employee_key, week_start, count(*) AS session_count,
       count(DISTINCT begin_session_time::DATE) AS days_present, sum(session_duration_hours) AS total_hours,
       sum(if(isodow(begin_session_time) > 5, session_duration_hours, 0)) AS weekend_hours,
       first(shift ORDER BY same_shift DESC, shift) AS usual_shift,
       min(date_diff('second', previous_end, begin_session_time)) / 3600 AS shortest_rest_hours
FROM sessions
GROUP BY ALL
