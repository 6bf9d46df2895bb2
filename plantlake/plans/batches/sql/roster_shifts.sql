-- The production shifts of the years 2000 to 2039.
SELECT shift, calendar_day + to_hours(opens) AS shift_start, calendar_day + to_hours(closes) AS shift_end
FROM range(TIMESTAMP '1999-12-31', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) calendar(calendar_day)
JOIN (VALUES ('Day', 6, 14, '12345'), ('Swing', 14, 22, '12345'), ('Night', 22, 30, '71234'),
             ('Weekend Swing', 10, 22, '67'), ('Weekend Night', 22, 34, '56')) shifts(shift, opens, closes, weekdays)
  ON contains(weekdays, isodow(calendar_day)::VARCHAR)
