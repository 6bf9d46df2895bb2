-- One row per anonymous key, with its sessions and mapped segments.
WITH people AS (
    SELECT upper(sha256(upper(trim(left(employee_id, 50), ' ')))) AS anon_employee_key,
           min(swipe_timestamp) AS first_swipe, max(swipe_timestamp) AS last_swipe, count(*) AS swipe_count,
           count(DISTINCT card_number) AS card_count, count(DISTINCT employee_id) AS id_spellings
    FROM badge_access_event
    WHERE swipe_timestamp IS NOT NULL AND employee_id IS NOT NULL
    GROUP BY 1
)
SELECT *,
       (SELECT count(*) FROM badge_activity_sessions WHERE anon_employee_key = p.anon_employee_key) AS session_count,
       (SELECT count(*) // 2 FROM badge_pathing_points WHERE anon_employee_key = p.anon_employee_key) AS segment_count
FROM people p
