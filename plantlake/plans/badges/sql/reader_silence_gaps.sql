-- Gaps of a day or more between a door's consecutive swipe times.
WITH times AS (
    SELECT DISTINCT door_name, date_trunc('second', swipe_timestamp) AS silent_from
    FROM badge_access_event
    WHERE swipe_timestamp >= DATE '2026-01-15' AND door_name IS NOT NULL
), gaps AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY door_name ORDER BY silent_from) AS silent_until,
           date_diff('second', silent_from, silent_until) / 3600 AS gap_hours
    FROM times
)
SELECT *, avg(gap_hours) OVER (PARTITION BY door_name) AS mean_gap_hours FROM gaps QUALIFY gap_hours >= 24
