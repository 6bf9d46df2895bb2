-- Once the feed is consumed: the sessions of timely swipes that ended 34 hours before the latest, and the other swipes.
WITH swipes AS (
    SELECT anon_employee_key, swipe_timestamp,
           loaded_at BETWEEN swipe_timestamp AND swipe_timestamp + INTERVAL 24 HOUR AS timely, count(*) AS copies
    FROM badge_swipes_anonymized
    WHERE swipe_date >= DATE '2026-01-15'
    GROUP BY ALL
), paused AS (
    SELECT *, date_diff('minute', lag(swipe_timestamp) OVER person, swipe_timestamp) AS pause
    FROM swipes
    WHERE timely
    WINDOW person AS (PARTITION BY anon_employee_key ORDER BY swipe_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (pause >= 600) OVER (PARTITION BY anon_employee_key ORDER BY swipe_timestamp) AS session
    FROM paused
)
SELECT 'session' AS record_type, anon_employee_key, min(swipe_timestamp) AS begin_time,
       max(swipe_timestamp) AS end_time, sum(copies)::BIGINT AS swipe_count
FROM numbered
GROUP BY anon_employee_key, session
HAVING date_diff('minute', end_time, (SELECT max(swipe_timestamp) FROM paused)) >= 34 * 60
UNION ALL
SELECT 'set_aside', anon_employee_key, swipe_timestamp, swipe_timestamp, copies FROM swipes WHERE NOT timely
