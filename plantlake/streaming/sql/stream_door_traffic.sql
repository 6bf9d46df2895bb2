-- Once the feed is consumed: distinct swipes per hour and door pattern.
SELECT date_trunc('hour', swipe_timestamp) AS hour_start, door_name_pattern, count(*) AS swipe_count,
       count(*) FILTER (coalesce(trim(employee_id, ' '), '') = '') AS guest_swipes
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM badge_access_event WHERE swipe_timestamp IS NOT NULL)
LEFT JOIN door_coordinate_mapping USING (door_name)
GROUP BY 1, 2
