-- Session counts under five inactivity thresholds.
SELECT gap_hours, count(session_number) AS session_count, count(*) FILTER (swipe_count = 1) AS single_swipe_sessions,
       count(*) FILTER (duration_seconds < 60) AS micro_sessions,
       count(*) FILTER (duration_seconds > 54000) AS overlong_sessions,
       avg(round(duration_seconds / 3600, 6)) FILTER (duration_seconds BETWEEN 60 AND 54000) AS avg_usable_hours
FROM (SELECT unnest([4, 6, 8, 10, 12]) AS gap_hours)
LEFT JOIN sessions_by_gap ON gap_minutes = gap_hours * 60
GROUP BY 1
