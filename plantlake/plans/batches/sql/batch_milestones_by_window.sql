-- The milestone row of each batch, for the reporting window and for the whole history.
WITH windows AS (
    SELECT unnest([TIMESTAMP '2026-01-01', TIMESTAMP '2022-01-01']) AS window_start
), extremes AS (
    SELECT window_start, batch_id, milestone, min(time_value) AS earliest, max(time_value) AS latest,
           min(code_value) AS lowest, max(code_value) AS highest, min(number_value) AS volume
    FROM milestone_matches JOIN windows ON event_time >= window_start
    GROUP BY ALL
), by_name AS (
    SELECT window_start, batch_id, min(volume) AS volume,
           map(list(milestone), list(earliest)) AS earliest, map(list(milestone), list(latest)) AS latest,
           map(list(milestone), list(lowest)) AS lowest, map(list(milestone), list(highest)) AS highest
    FROM extremes
    GROUP BY ALL
), batches AS (
    SELECT window_start, batch_id, count(*) AS raw_event_count,
           date_trunc('month', min(event_time))::DATE AS first_event_month
    FROM event_history JOIN windows ON event_time >= window_start
    GROUP BY ALL
)
SELECT b.window_start, b.batch_id,
       earliest.process_start_time, lowest.process_unit, volume AS batch_volume_liters,
       earliest.stage_a_cip_init_start, latest.stage_a_cip_cycle_start, latest.stage_a_cip_cycle_end,
       latest.stage_a_cip_release_end, earliest.stage_a_process_start, latest.stage_a_init_end,
       earliest.stage_a_fill_start, earliest.stage_a_fill_end, latest.stage_a_transfer_end,
       latest.stage_a_post_rinse_end,
       earliest.stage_b_cip_init_start, lowest.stage_b_cip_unit, latest.stage_b_cip_cycle_start,
       latest.stage_b_cip_cycle_end, latest.stage_b_cip_release_end, earliest.stage_b_process_start,
       latest.stage_b_receive_end, highest.stage_b_recipe_variant, latest.stage_b_ph_init_start,
       latest.stage_b_ph_init_end, latest.stage_b_buffer_add_end, latest.stage_b_aging_end, latest.stage_b_send_end,
       earliest.stage_c_load_clean_start, latest.stage_c_load_clean_end, earliest.stage_c_cip_init_start,
       earliest.stage_c_cip_cycle_start, earliest.stage_c_cip_cycle_end, earliest.stage_c_cip_reassembly_start,
       latest.stage_c_cip_reassembly_end, earliest.stage_c_separation_start, latest.stage_c_init_end,
       earliest.stage_c_precool_end, latest.stage_c_centrifugation_end, latest.stage_c_decel_end,
       earliest.stage_c_harvest_start, latest.stage_c_harvest_end, latest.stage_c_weighing_end,
       raw_event_count, first_event_month
FROM batches b LEFT JOIN by_name n ON b.window_start = n.window_start AND b.batch_id IS NOT DISTINCT FROM n.batch_id
