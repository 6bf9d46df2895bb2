-- The event at the time of each gold milestone that is an event's own time.
WITH timed AS (
    SELECT batch_id, COLUMNS('_(start|end|time)$') FROM batch_process_times_gold
), milestones AS (
    UNPIVOT timed ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME milestone VALUE milestone_time
)
SELECT batch_id, milestone, milestone_time, action_path, event_description, equipment_unit,
       count(*) OVER rule AS match_count,
       date_diff('second', min(event_time) OVER rule, max(event_time) OVER rule) AS spread_seconds
FROM milestones JOIN milestone_matches USING (batch_id, milestone)
WHERE event_time >= DATE '2026-01-01' AND NOT regexp_matches(milestone, 'aging|load_clean')
WINDOW rule AS (PARTITION BY batch_id, milestone)
QUALIFY row_number() OVER (
    rule ORDER BY event_time <> milestone_time, action_path, event_description, equipment_unit) = 1
