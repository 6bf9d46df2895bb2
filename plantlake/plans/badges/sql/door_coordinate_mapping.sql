-- Every door name tried against every pattern; the longest wins.
SELECT door_name, door_name_pattern, latitude, longitude, access_point_type,
       count(door_name_pattern) OVER (PARTITION BY door_name) AS matching_patterns, swipe_count
FROM (SELECT door_name, count(*) AS swipe_count FROM badge_access_event WHERE door_name IS NOT NULL GROUP BY 1)
LEFT JOIN door_location_reference ON door_name LIKE door_name_pattern
QUALIFY row_number() OVER (
    PARTITION BY door_name ORDER BY length(rtrim(door_name_pattern, ' ')) DESC, door_name_pattern DESC) = 1
