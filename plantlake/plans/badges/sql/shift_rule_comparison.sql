-- Reliable sessions by their reported shift and the shift that the documented windows would give them.
WITH windows(name, place, opens_at, closes_at, weekdays) AS (
    VALUES ('Day', 1, 6, 14, '12345'), ('Swing', 2, 14, 22, '12345'), ('Night', 3, 22, 30, '12345'),
           ('Night', 3, -2, 6, '12345'), ('Weekend Swing', 4, 10, 22, '67'),
           ('Weekend Night', 5, 22, 34, '56'), ('Weekend Night', 5, -2, 10, '56')
), shared AS (
    SELECT *, begin_session_time::DATE + to_hours(opens_at) AS opens,
           date_diff('minute', greatest(opens, begin_session_time),
                     least(begin_session_time::DATE + to_hours(closes_at), end_session_time)) AS overlap
    FROM badge_activity_sessions, windows
    WHERE data_quality_flag = 0
), attributed AS (
    SELECT anon_employee_key, session_number, session_duration_hours, shift AS reported_shift,
           first(name ORDER BY overlap DESC, place)
               FILTER (overlap > 0 AND contains(weekdays, isodow(opens)::VARCHAR)) AS proposed_shift
    FROM shared
    GROUP BY 1, 2, 3, 4
)
SELECT reported_shift, proposed_shift, count(*) AS session_count, count(DISTINCT anon_employee_key) AS people,
       sum(session_duration_hours) AS total_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY reported_shift) AS share_of_reported
FROM attributed
GROUP BY 1, 2
