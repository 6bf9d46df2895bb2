-- The milestone rows of the whole history.
SELECT * EXCLUDE (window_start) FROM batch_milestones_by_window WHERE year(window_start) = 2022
