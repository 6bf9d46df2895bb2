-- The milestones of the starter rules, with their patterns written out as regular expressions.
WITH matched AS (
    SELECT batch_id, event_time, unnest(['first_hold', 'last_alarm', 'cleaning_end']) AS milestone,
           unnest([
               event_description ~ '(?s)STATE[_-]HELD.*' AND action_path ~ '(?s).*STAGE_[A-C].*',
               event_description ~ '(?s).*ALARM_.*raised' AND equipment_unit ~ '(?s).*-[^S]...[1-9]',
               event_description LIKE 'STATE_COMPLETE%' AND contains(action_path, '_CIP_')
                   AND equipment_unit ~ '(?s).*SKID[12]'
               OR event_description IS NOT NULL AND action_path ~ '(?s).*CIP.RELEASE.*:1-[1-2]\\.*'
           ]) AS matches
    FROM batch_events_normalized
)
SELECT batch_id, milestone, if(milestone = 'first_hold', min(event_time), max(event_time)) AS milestone_time,
       count(*) AS match_count
FROM matched
WHERE matches AND batch_id IS NOT NULL
GROUP BY batch_id, milestone
