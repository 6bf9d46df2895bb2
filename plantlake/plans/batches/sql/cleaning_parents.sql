-- Every batch, whether it is a cleaning batch, and the parent in a cleaning batch's latest report.
SELECT batch_id, starts_with(batch_id, 'BATCH_CIP_') AS is_cleaning,
       first(split_part(event_description, ' ', 2) ORDER BY event_time DESC, event_description DESC)
           FILTER (starts_with(batch_id, 'BATCH_CIP_') AND starts_with(event_description, 'REPORT_CIP_PARENT '))
           AS parent_id
FROM batch_events_normalized
GROUP BY ALL
