-- Each distinct text from which a value is read.
WITH texts AS (
    SELECT batch_id, milestone AS field, event_description, count(*) AS event_count, number_value, code_value,
           if(milestone LIKE '%load_clean%', time_value, NULL) AS time_value
    FROM milestone_matches
    WHERE event_time >= DATE '2026-01-01' AND regexp_matches(milestone, 'volume|variant|load_clean')
    GROUP BY ALL
)
SELECT *, (number_value IS NOT NULL OR time_value IS NOT NULL
           OR regexp_full_match(coalesce(code_value, ''), '[0-9]{2}'))::INT AS parse_ok
FROM texts
