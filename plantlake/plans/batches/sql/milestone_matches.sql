-- Each event since 2022 once per milestone whose rule it matches, with what it would give that milestone.
WITH by_path AS (
    SELECT * FROM (SELECT DISTINCT action_path FROM event_history)
    JOIN milestone_signals ON regexp_matches(action_path, phase, 's')
), by_description AS (
    SELECT * FROM (SELECT DISTINCT event_description FROM event_history)
    JOIN (SELECT DISTINCT code FROM milestone_signals) ON regexp_matches(event_description, code, 's')
), matched AS (
    SELECT *, substr(event_description, if(milestone LIKE '%start', 25, 23), 16) AS typed_time
    FROM event_history JOIN by_path USING (action_path) JOIN by_description USING (event_description, code)
    WHERE event_time >= DATE '2022-01-01'
)
SELECT batch_id, milestone, event_time, event_description, action_path, equipment_unit,
       CASE WHEN milestone LIKE '%load_clean%'
            THEN if(regexp_full_match(typed_time, '\d{4}-\d\d-\d\d \d\d:\d\d'),
                    try_strptime(typed_time, '%Y-%m-%d %H:%M'), NULL)
            WHEN milestone = 'stage_b_aging_end'
            THEN event_time + to_minutes(if(event_time > TIMESTAMP '2022-03-17', 120, 300))
            ELSE event_time END AS time_value,
       CASE WHEN milestone = 'stage_b_recipe_variant' THEN substr(event_description, 96, 2)
            WHEN milestone LIKE '%_unit' THEN equipment_unit END AS code_value,
       CASE WHEN milestone = 'batch_volume_liters'
            THEN try_cast(regexp_extract(event_description, '^[^ ]* ([-+.eE0-9 ]*) UNITS ', 1) AS DECIMAL(18, 2))
            END AS number_value
FROM matched
