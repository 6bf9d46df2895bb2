-- Sessions with flags and shifts, under the reporting rules and under the documented ones.
WITH sessions AS (
    SELECT *, gap_minutes = 601 AS documented, duration_seconds BETWEEN 60 AND 54000 AS usable
    FROM sessions_by_gap
    WHERE gap_minutes = 601 OR (gap_minutes = 600 AND duration_seconds > 0)
), windows(name, place, opens_at, closes_at, reporting_days, documented_days) AS (
    VALUES ('Day', 1, 6, 14, '12345', '12345'), ('Swing', 2, 14, 22, '12345', '12345'),
           ('Night', 3, 22, 30, '1234567', '12345'), ('Night', 3, -2, 6, '1234567', '12345'),
           ('Weekend Swing', 4, 10, 22, '67', '67'),
           ('Weekend Night', 5, 22, 34, '1234567', '56'), ('Weekend Night', 5, -2, 10, '1234567', '56')
), placed AS (
    SELECT *, begin_session_time::DATE + to_hours(opens_at) AS opens,
           begin_session_time::DATE + to_hours(closes_at) AS closes
    FROM sessions, windows
), shared AS (
    SELECT documented, anon_employee_key, session_number, name, place,
           max(CASE WHEN usable AND contains(if(documented, documented_days, reporting_days), isodow(opens)::VARCHAR)
                    THEN greatest(0, date_diff('minute', greatest(opens, begin_session_time),
                                                         least(closes, end_session_time)))
                    ELSE 0 END) AS overlap
    FROM placed
    GROUP BY ALL
), with_primary AS (
    SELECT *, first(name) OVER (
        PARTITION BY documented, anon_employee_key, session_number ORDER BY overlap DESC, place) AS main
    FROM shared
), shifts AS (
    SELECT documented, anon_employee_key, session_number, main, max(overlap) AS most,
           list(round(overlap / 60, 6) ORDER BY place) AS hours_in,
           first(if(overlap BETWEEN 60 AND 240, name, NULL)
                 ORDER BY overlap DESC, if(NOT documented AND main = 'Night' AND name = 'Swing', 0, place))
               FILTER (name <> main AND (documented OR main NOT LIKE 'Weekend%' OR name LIKE 'Weekend%')) AS minor
    FROM with_primary
    GROUP BY ALL
)
SELECT documented, anon_employee_key, session_number,
       begin_session_time, begin_session_door_name, end_session_time, end_session_door_name,
       if(usable, round(duration_seconds / 3600, 6), NULL) AS session_duration_hours,
       round(duration_seconds / 3600, 6) AS raw_session_duration_hours, swipe_count,
       (duration_seconds < 60)::INT AS is_micro_session_flag,
       (duration_seconds > 54000)::INT AS exceeds_max_duration_flag, (NOT usable)::INT AS data_quality_flag,
       if(documented AND most = 0, NULL, main) AS shift,
       hours_in[1] AS hours_in_day, hours_in[2] AS hours_in_swing, hours_in[3] AS hours_in_night,
       hours_in[4] AS hours_in_weekend_swing, hours_in[5] AS hours_in_weekend_night, minor AS minor_shift
FROM sessions JOIN shifts USING (documented, anon_employee_key, session_number)
