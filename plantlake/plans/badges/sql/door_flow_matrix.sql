-- Realistic segments per ordered pair of doors.
SELECT origin_door_name, end_door_name, count(*) AS segment_count, count(DISTINCT anon_employee_key) AS people,
       avg(duration_hours) AS avg_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_door_name) AS share_of_origin
FROM badge_path_segments
WHERE unrealistic_gap_flag = 0 AND origin_door_name IS NOT NULL AND end_door_name IS NOT NULL
GROUP BY 1, 2
