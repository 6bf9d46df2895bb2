-- Each swipe with the strictly later one that follows it on the same key and card.
WITH paired AS (
    SELECT anon_employee_key, card_number, row_number() OVER card AS segment_order,
           door_name AS origin_door_name, swipe_timestamp AS origin_badge_time,
           lead(door_name) OVER card AS end_door_name, lead(swipe_timestamp) OVER card AS end_badge_time
    FROM badge_swipes_anonymized
    WINDOW card AS (PARTITION BY anon_employee_key, card_number ORDER BY swipe_timestamp, door_name NULLS FIRST)
)
SELECT anon_employee_key, card_number, segment_order,
       origin_door_name, origin_badge_time, o.latitude AS origin_latitude, o.longitude AS origin_longitude,
       end_door_name, end_badge_time, e.latitude AS end_latitude, e.longitude AS end_longitude,
       round(date_diff('second', origin_badge_time, end_badge_time) / 3600, 6) AS duration_hours,
       (end_badge_time > origin_badge_time + INTERVAL 12 HOUR)::INT AS unrealistic_gap_flag,
       (o.latitude + o.longitude + e.latitude + e.longitude IS NOT NULL)::INT AS has_coordinates
FROM paired
LEFT JOIN door_coordinate_mapping o ON o.door_name = origin_door_name
LEFT JOIN door_coordinate_mapping e ON e.door_name = end_door_name
WHERE end_badge_time > origin_badge_time
