-- The shift columns of each session.
SELECT anon_employee_key, session_number, COLUMNS('^hours_in_'), shift, minor_shift FROM badge_activity_sessions
