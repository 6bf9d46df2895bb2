-- Faulty rows and doubtful sessions per day.
WITH swipes AS (
    SELECT swipe_timestamp::DATE AS swipe_date, count(*) AS swipe_count,
           count(*) FILTER (coalesce(trim(employee_id, ' '), '') = '') AS missing_id_swipes,
           count(*) - count(DISTINCT (swipe_timestamp, card_number, door_name, employee_id)) AS repeated_swipes,
           count(*) FILTER (loaded_at > swipe_timestamp + INTERVAL 24 HOUR) AS late_swipes
    FROM badge_access_event
    WHERE swipe_timestamp >= DATE '2026-01-15'
    GROUP BY 1
)
SELECT swipes.*, count(s.session_number) AS session_count,
       count(*) FILTER (s.swipe_count = 1) AS single_swipe_sessions,
       count(*) FILTER (duration_seconds < 60) AS micro_sessions,
       count(*) FILTER (duration_seconds > 54000) AS overlong_sessions
FROM swipes LEFT JOIN sessions_by_gap s ON gap_minutes = 600 AND begin_session_time::DATE = swipe_date
GROUP BY ALL
