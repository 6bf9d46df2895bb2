-- Presence per clock hour. The peak is found by counting who is there whenever somebody comes.
WITH stays AS (
    SELECT anon_employee_key, date_trunc('second', begin_session_time) AS comes,
           date_trunc('second', end_session_time) AS goes
    FROM badge_activity_sessions
    WHERE data_quality_flag = 0
), clock AS (
    SELECT unnest(range(date_trunc('hour', min(comes)), max(goes), INTERVAL 1 HOUR)) AS hour_start FROM stays
), pieces AS (
    SELECT hour_start, anon_employee_key, greatest(comes, hour_start) AS comes,
           least(goes, hour_start + INTERVAL 1 HOUR) AS goes
    FROM clock JOIN stays ON stays.comes < hour_start + INTERVAL 1 HOUR AND stays.goes > hour_start
), crowded AS (
    SELECT a.*, count(*) AS present
    FROM pieces a JOIN pieces b ON a.hour_start = b.hour_start AND b.comes <= a.comes AND a.comes < b.goes
    GROUP BY ALL
)
SELECT hour_start, count(DISTINCT anon_employee_key) AS headcount,
       coalesce(sum(date_diff('second', comes, goes)), 0) / 3600 AS person_hours,
       coalesce(max(present), 0) AS peak_present
FROM clock LEFT JOIN crowded USING (hour_start)
GROUP BY 1
