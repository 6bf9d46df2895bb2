-- Dwell within reliable sessions per shift and type of origin door.
SELECT shift, coalesce(access_point_type, 'unknown') AS area, count(*) AS segment_count,
       count(DISTINCT (s.anon_employee_key, session_number)) AS session_count,
       sum(duration_hours) AS total_hours, median(duration_hours) AS median_hours
FROM badge_path_segments p
JOIN badge_activity_sessions s
  ON s.anon_employee_key = p.anon_employee_key
 AND origin_badge_time >= begin_session_time AND end_badge_time <= end_session_time
LEFT JOIN door_coordinate_mapping ON door_name = origin_door_name
WHERE unrealistic_gap_flag = 0 AND data_quality_flag = 0
GROUP BY ALL
