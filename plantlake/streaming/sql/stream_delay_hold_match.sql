-- Once both feeds are consumed: every valid report with the holds within half an hour of its start.
WITH holds AS (
    SELECT * FROM batch_events_normalized WHERE starts_with(event_description, 'STATE_HELD')
)
SELECT DISTINCT message_id, event_time AS hold_time, source_system, delay_id, r.batch_id, step, delay_start,
       date_diff('second', delay_start, event_time) AS offset_seconds
FROM valid_delay_reports r
LEFT JOIN holds
  ON holds.batch_id = r.batch_id AND contains(action_path, step)
 AND event_time BETWEEN delay_start - INTERVAL 30 MINUTE AND delay_start + INTERVAL 30 MINUTE
