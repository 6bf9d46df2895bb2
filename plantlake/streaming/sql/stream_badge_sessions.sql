-- Once the feed is consumed: every session, lone swipes included.
SELECT anon_employee_key, begin_session_time, end_session_time, swipe_count, duration_seconds,
       (duration_seconds NOT BETWEEN 60 AND 54000)::INT AS data_quality_flag
FROM sessions_by_gap
WHERE gap_minutes = 600
