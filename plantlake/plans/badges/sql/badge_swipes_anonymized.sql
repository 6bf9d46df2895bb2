-- Swipes that say who and when, under anonymous keys.
SELECT upper(sha256(upper(trim(left(employee_id, 50), ' ')))) AS anon_employee_key,
       swipe_timestamp, swipe_timestamp::DATE AS swipe_date, card_number, door_name, loaded_at
FROM badge_access_event
WHERE swipe_timestamp IS NOT NULL AND trim(left(employee_id, 50), ' ') <> ''
