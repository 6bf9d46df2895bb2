-- Events per recipe, phase and code, and how many of them match a rule.
SELECT split_part(action_path, '\', 1) AS recipe, split_part(split_part(action_path, '\', -2), ':', 1) AS phase,
       string_split(event_description, ' ')[1] AS event_code,
       count(*) AS event_count, count(DISTINCT batch_id) AS batch_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen, count(mapped) AS mapped_events
FROM batch_events_normalized
LEFT JOIN (SELECT DISTINCT action_path, event_description, true AS mapped FROM milestone_matches)
    USING (action_path, event_description)
GROUP BY ALL
