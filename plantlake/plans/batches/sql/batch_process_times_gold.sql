-- The milestone rows of the reporting window.
SELECT * EXCLUDE (window_start, first_event_month) FROM batch_milestones_by_window WHERE year(window_start) = 2026
