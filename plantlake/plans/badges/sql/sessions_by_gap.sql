-- Every session, lone swipes included, under each gap in minutes that some job uses.
WITH swipes AS (
    SELECT anon_employee_key, swipe_timestamp, door_name, row_number() OVER person AS place,
           date_diff('minute', lag(swipe_timestamp) OVER person, swipe_timestamp) AS pause
    FROM badge_swipes_anonymized
    WHERE swipe_date >= DATE '2026-01-15'
    WINDOW person AS (PARTITION BY anon_employee_key ORDER BY swipe_timestamp, door_name NULLS FIRST)
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause >= gap_minutes)
                  OVER (PARTITION BY gap_minutes, anon_employee_key ORDER BY place) AS session_number
    FROM (SELECT *, unnest([240, 360, 480, 600, 601, 720]) AS gap_minutes FROM swipes)
)
SELECT gap_minutes, anon_employee_key, session_number,
       min(swipe_timestamp) AS begin_session_time, first(door_name ORDER BY place) AS begin_session_door_name,
       max(swipe_timestamp) AS end_session_time, last(door_name ORDER BY place) AS end_session_door_name,
       count(*) AS swipe_count, date_diff('second', min(swipe_timestamp), max(swipe_timestamp)) AS duration_seconds
FROM numbered
GROUP BY ALL
