-- Three stages and two waits per lot.
WITH steps AS (
    SELECT batch_id, unnest(['STAGE_A', 'STAGE_B', 'STAGE_C', 'A_TO_B', 'B_TO_C']) AS step, line,
           unnest([stage_a_process_start, stage_b_process_start, stage_c_separation_start,
                   stage_a_post_rinse_end, stage_b_send_end]) AS start_time,
           unnest([stage_a_transfer_end, stage_b_send_end, stage_c_weighing_end,
                   stage_b_process_start, stage_c_separation_start]) AS end_time
    FROM lot_master JOIN batch_process_times_gold USING (batch_id)
)
SELECT *, date_diff('microsecond', start_time, end_time) / 3600e6 AS hours,
       CASE WHEN hours IS NULL THEN 'missing' WHEN hours < 0 THEN 'negative'
            WHEN hours > 150 THEN 'unrealistic' ELSE 'ok' END AS quality
FROM steps
