-- The milestone rows once every resolved cleaning batch has moved to the production batch at the end of its chain.
SELECT coalesce(root_batch_id, batch_id) AS batch_id,
       min(COLUMNS('process_start_time')), min(COLUMNS('process_unit')), min(COLUMNS('batch_volume_liters')),
       min(COLUMNS('stage_a_cip_init_start')), max(COLUMNS('stage_a_cip_cycle_start')),
       max(COLUMNS('stage_a_cip_cycle_end')), max(COLUMNS('stage_a_cip_release_end')),
       min(COLUMNS('stage_a_process_start')), max(COLUMNS('stage_a_init_end')), min(COLUMNS('stage_a_fill_start')),
       min(COLUMNS('stage_a_fill_end')), max(COLUMNS('stage_a_transfer_end')), max(COLUMNS('stage_a_post_rinse_end')),
       min(COLUMNS('stage_b_cip_init_start')), min(COLUMNS('stage_b_cip_unit')),
       max(COLUMNS('stage_b_cip_cycle_start')), max(COLUMNS('stage_b_cip_cycle_end')),
       max(COLUMNS('stage_b_cip_release_end')), min(COLUMNS('stage_b_process_start')),
       max(COLUMNS('stage_b_receive_end')), max(COLUMNS('stage_b_recipe_variant')),
       max(COLUMNS('stage_b_ph_init_start')), max(COLUMNS('stage_b_ph_init_end')),
       max(COLUMNS('stage_b_buffer_add_end')), max(COLUMNS('stage_b_aging_end')), max(COLUMNS('stage_b_send_end')),
       min(COLUMNS('stage_c_load_clean_start')), max(COLUMNS('stage_c_load_clean_end')),
       min(COLUMNS('stage_c_cip_init_start')), min(COLUMNS('stage_c_cip_cycle_start')),
       min(COLUMNS('stage_c_cip_cycle_end')), min(COLUMNS('stage_c_cip_reassembly_start')),
       max(COLUMNS('stage_c_cip_reassembly_end')), min(COLUMNS('stage_c_separation_start')),
       max(COLUMNS('stage_c_init_end')), min(COLUMNS('stage_c_precool_end')),
       max(COLUMNS('stage_c_centrifugation_end')), max(COLUMNS('stage_c_decel_end')),
       min(COLUMNS('stage_c_harvest_start')), max(COLUMNS('stage_c_harvest_end')), max(COLUMNS('stage_c_weighing_end')),
       count(root_batch_id) AS linked_cip_batches, sum(raw_event_count)::BIGINT AS raw_event_count
FROM batch_process_times_gold LEFT JOIN cip_chain_resolution ON cip_batch_id = batch_id
GROUP BY 1
