-- Once the feed is consumed: each batch's main milestones and the furthest that it reached.
SELECT batch_id, process_start_time, stage_a_process_start, stage_a_transfer_end, stage_b_process_start,
       stage_b_send_end, stage_c_separation_start, stage_c_weighing_end, batch_volume_liters, raw_event_count,
       last_event_time,
       CASE WHEN stage_c_weighing_end IS NOT NULL THEN 'DONE' WHEN stage_c_separation_start IS NOT NULL THEN 'STAGE_C'
            WHEN stage_b_send_end IS NOT NULL THEN 'B_TO_C' WHEN stage_b_process_start IS NOT NULL THEN 'STAGE_B'
            WHEN stage_a_transfer_end IS NOT NULL THEN 'A_TO_B' WHEN stage_a_process_start IS NOT NULL THEN 'STAGE_A'
            ELSE 'NOT_STARTED' END AS progress
FROM batch_process_times_gold
JOIN (SELECT batch_id, max(event_time) AS last_event_time FROM batch_events_normalized GROUP BY 1) USING (batch_id)
