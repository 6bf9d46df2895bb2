-- Origin and end points of the last ten days' segments of at most twelve hours.
WITH recent AS (
    SELECT upper(sha256(upper(trim(left(employee_id, 50), ' ')))) AS anon_employee_key, card_number,
           swipe_timestamp, door_name,
           {'time': swipe_timestamp, 'door': door_name, 'lat': latitude, 'lon': longitude} AS here
    FROM badge_access_event LEFT JOIN door_coordinate_mapping USING (door_name)
    WHERE employee_id IS NOT NULL
      AND swipe_timestamp >= TIMESTAMP '2026-04-05 12:00' AND swipe_timestamp < TIMESTAMP '2026-04-15 12:00'
), paired AS (
    SELECT *, row_number() OVER card AS segment_order, lead(here) OVER card AS there
    FROM recent
    WINDOW card AS (PARTITION BY anon_employee_key, card_number ORDER BY swipe_timestamp, door_name NULLS FIRST)
), ends AS (
    SELECT *, unnest([1, 2]) AS point_order, unnest([here, there]) AS point
    FROM paired
    WHERE there.time > here.time AND there.time <= here.time + INTERVAL 12 HOUR
)
SELECT (('0x' || left(anon_employee_key, 8))::BIGINT & 2147483647)::INT AS path_id, anon_employee_key, card_number,
       10 * segment_order + point_order AS point_sequence, segment_order, point_order,
       ['Origin', 'End'][point_order] AS point_type,
       point.time AS point_time, point.door AS door_name, point.lat AS latitude, point.lon AS longitude,
       round(date_diff('second', here.time, there.time) / 3600, 6) AS duration_hours,
       (here.lat + here.lon + there.lat + there.lon IS NOT NULL)::INT AS has_coordinates
FROM ends
