-- Consecutive swipes of a known card, 50 m or more apart: at once, at over 20 km/h, or 150 km/h between sites.
WITH paired AS (
    SELECT anon_employee_key, card_number, swipe_timestamp AS origin_badge_time, door_name AS origin_door_name,
           lead(swipe_timestamp) OVER card AS end_badge_time, lead(door_name) OVER card AS end_door_name
    FROM badge_swipes_anonymized
    WHERE trim(card_number, ' ') <> ''
    WINDOW card AS (PARTITION BY anon_employee_key, card_number ORDER BY swipe_timestamp, door_name NULLS FIRST)
)
SELECT paired.*,
       2 * 6371 * asin(sqrt(sin(radians(e.latitude - o.latitude) / 2) ^ 2
           + cos(radians(o.latitude)) * cos(radians(e.latitude))
             * sin(radians(e.longitude - o.longitude) / 2) ^ 2)) AS distance_km,
       distance_km / nullif(date_diff('microsecond', origin_badge_time, end_badge_time) / 3600e6, 0) AS speed_kmh,
       if(speed_kmh IS NULL, 'same_instant', 'too_fast') AS reason
FROM paired
JOIN door_coordinate_mapping o ON o.door_name = origin_door_name
JOIN door_coordinate_mapping e ON e.door_name = end_door_name
WHERE distance_km >= 0.05 AND coalesce(speed_kmh, 'inf'::DOUBLE)
      > if(upper(split_part(origin_door_name, '-', 1)) = upper(split_part(end_door_name, '-', 1)), 20, 150)
