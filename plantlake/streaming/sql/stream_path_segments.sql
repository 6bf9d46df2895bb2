-- Once the feed is consumed: the realistic segments, unnumbered.
SELECT anon_employee_key, card_number, origin_badge_time, origin_door_name, origin_latitude, origin_longitude,
       end_badge_time, end_door_name, end_latitude, end_longitude, duration_hours, has_coordinates
FROM badge_path_segments
WHERE unrealistic_gap_flag = 0
