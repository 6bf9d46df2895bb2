-- Eighteen micro steps per lot: a cleaning for each stage, and then a chain in which each ends as the next starts.
WITH chains AS (
    SELECT batch_id, line, unnest([
        {'step': 'STAGE_A', 'parts': ['cip'], 'marks': [stage_a_cip_init_start, stage_a_cip_release_end]},
        {'step': 'STAGE_B', 'parts': ['cip'], 'marks': [stage_b_cip_init_start, stage_b_cip_release_end]},
        {'step': 'STAGE_C', 'parts': ['cip'], 'marks': [stage_c_cip_init_start, stage_c_cip_cycle_end]},
        {'step': 'STAGE_A', 'parts': ['init', 'fill', 'transfer', 'rinse'],
         'marks': [stage_a_process_start, stage_a_init_end, stage_a_fill_end, stage_a_transfer_end,
                   stage_a_post_rinse_end]},
        {'step': 'STAGE_B', 'parts': ['receive', 'ph', 'buffer', 'aging', 'send'],
         'marks': [stage_b_process_start, stage_b_receive_end, stage_b_ph_init_end, stage_b_buffer_add_end,
                   stage_b_aging_end, stage_b_send_end]},
        {'step': 'STAGE_C', 'parts': ['init', 'precool', 'spin', 'decel', 'harvest', 'weigh'],
         'marks': [stage_c_separation_start, stage_c_init_end, stage_c_precool_end, stage_c_centrifugation_end,
                   stage_c_decel_end, stage_c_harvest_end, stage_c_weighing_end]}]) AS link
    FROM lot_master JOIN batch_process_times_gold USING (batch_id)
), steps AS (
    SELECT batch_id, line, link.step, unnest(link.parts) AS micro_step,
           unnest(link.marks[:-2]) AS start_time, unnest(link.marks[2:]) AS end_time
    FROM chains
)
SELECT batch_id, step, micro_step,
       CASE WHEN micro_step IN ('cip', 'rinse') THEN 'cleaning' WHEN micro_step = 'aging' THEN 'hold'
            ELSE 'process' END AS step_type,
       line, start_time, end_time, date_diff('microsecond', start_time, end_time) / 3600e6 AS hours
FROM steps
