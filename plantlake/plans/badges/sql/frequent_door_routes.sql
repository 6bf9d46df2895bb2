-- Each site's ten most common pairs of adjoining segments.
WITH routes AS (
    SELECT upper(split_part(a.origin_door_name, '-', 1)) AS site,
           a.origin_door_name AS door_1, a.end_door_name AS door_2, b.end_door_name AS door_3,
           count(*) AS occurrences, count(DISTINCT a.anon_employee_key) AS people
    FROM badge_path_segments a
    JOIN badge_path_segments b
      ON a.anon_employee_key = b.anon_employee_key AND a.card_number IS NOT DISTINCT FROM b.card_number
     AND a.end_badge_time = b.origin_badge_time AND a.end_door_name = b.origin_door_name
    WHERE a.unrealistic_gap_flag + b.unrealistic_gap_flag = 0 AND a.origin_door_name || b.end_door_name IS NOT NULL
    GROUP BY ALL
)
SELECT site,
       (row_number() OVER (PARTITION BY site ORDER BY occurrences DESC, door_1, door_2, door_3))::INT AS route_rank,
       * EXCLUDE (site)
FROM routes
QUALIFY route_rank <= 10
