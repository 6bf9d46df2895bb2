-- The codes and phases that set each milestone, as regular expressions in which _ stands for any character.
SELECT milestone, replace('^(' || code || ')', '_', '.') AS code, replace(phase, '_', '.') AS phase
FROM (VALUES
    ('process_start_time', 'STATE_RUNNING', 'PROCESS_INIT_PATH_[ABC]'),
    ('process_start_time', 'PROMPT_LOT_VERIFY', 'PROCESS_INIT_ALTERNATE'),
    ('process_unit', 'STATE_RUNNING', 'PROCESS_INIT_PATH_[AB]'),
    ('batch_volume_liters', 'REPORT_BATCH_VOLUME', 'VOLUME_ENTRY_PATH_[AB]'),
    ('stage_a_cip_init_start', 'STATE_RUNNING', 'STAGE_A_CIP_SKID_SELECT'),
    ('stage_a_cip_cycle_start', 'PROMPT_BEGIN_CIP', 'STAGE_A_CIP_INIT'),
    ('stage_a_cip_cycle_end', 'STATE_COMPLETE', 'STAGE_A_CIP_CYCLE'),
    ('stage_a_cip_release_end', 'STATE_COMPLETE', 'STAGE_A_CIP_RELEASE'),
    ('stage_a_process_start', 'STATE_RUNNING', 'STAGE_A_PROCESS_(PRIMARY|ALTERNATE)'),
    ('stage_a_process_start', 'PROMPT_LOT_VERIFY_ENTRY', 'STAGE_A_INIT_VARIANT'),
    ('stage_a_init_end', 'PROMPT_STAGE_A_INIT_CONFIRM|STATE_COMPLETE', 'STAGE_A_INIT_(PRIMARY|ALTERNATE)'),
    ('stage_a_fill_start', 'PROMPT_STAGE_A_FILL_READY', 'STAGE_A_INIT_PRIMARY'),
    ('stage_a_fill_end', 'STATE_RUNNING', 'STAGE_A_RECEIVE_INIT'),
    ('stage_a_transfer_end', 'STATE_RUNNING', 'STAGE_A_POST_RINSE'),
    ('stage_a_post_rinse_end', 'STATE_COMPLETE', 'STAGE_A_POST_RINSE'),
    ('stage_b_cip_init_start', 'STATE_RUNNING', 'STAGE_B_CIP_SELECT_(PRIMARY|ALTERNATE)'),
    ('stage_b_cip_unit', 'STATE_RUNNING', 'STAGE_B_CIP_SELECT_(PRIMARY|ALTERNATE)'),
    ('stage_b_cip_cycle_start', 'PROMPT_BEGIN_CIP', 'STAGE_B_CIP_INIT_(PRIMARY|ALTERNATE)'),
    ('stage_b_cip_cycle_end', 'STATE_COMPLETE', 'STAGE_B_CIP_CYCLE_(PRIMARY|ALTERNATE)'),
    ('stage_b_cip_release_end', 'STATE_COMPLETE', 'STAGE_B_CIP_RELEASE_(PRIMARY|ALTERNATE)'),
    ('stage_b_process_start', 'STATE_RUNNING', 'STAGE_B_RECEIVE_INIT_(PRIMARY|ALTERNATE)'),
    ('stage_b_receive_end', 'STATE_COMPLETE', 'STAGE_B_RECEIVE_INIT_(PRIMARY|ALTERNATE)'),
    ('stage_b_recipe_variant', 'PROMPT_SELECT_RECIPE_VARIANT', 'STAGE_B_PH_INIT_(PRIMARY|ALTERNATE)'),
    ('stage_b_ph_init_start', 'PROMPT_STAGE_B_PH_SAMPLE_CONFIRM', 'STAGE_B_PH_PROMPTS_(PRIMARY|ALTERNATE)'),
    ('stage_b_ph_init_end', 'STATE_COMPLETE', 'STAGE_B_PH_INIT_(PRIMARY|ALTERNATE)'),
    ('stage_b_buffer_add_end', 'STATE_COMPLETE', 'STAGE_B_BUFFER_ADD_(PRIMARY|ALTERNATE)'),
    ('stage_b_aging_end', 'STATE_COMPLETE', 'STAGE_B_BUFFER_ADD_(PRIMARY|ALTERNATE)'),
    ('stage_b_send_end', 'STATE_COMPLETE', 'STAGE_B_SEND_(PRIMARY|ALTERNATE)'),
    ('stage_c_load_clean_start', 'REPORT_LOAD_CLEAN_START', 'STAGE_C_REASSEMBLY'),
    ('stage_c_load_clean_end', 'REPORT_LOAD_CLEAN_END', 'STAGE_C_REASSEMBLY'),
    ('stage_c_cip_init_start', 'STATE_RUNNING', 'STAGE_C_CIP_SKID_SELECT'),
    ('stage_c_cip_cycle_start', 'PROMPT_BEGIN_CIP', 'STAGE_C_CIP_INIT'),
    ('stage_c_cip_cycle_end', 'PROMPT_CIP_RELEASE_CONFIRM', 'STAGE_C_CIP_RELEASE'),
    ('stage_c_cip_reassembly_start', 'PROMPT_REASSEMBLY_INSPECT', 'STAGE_C_REASSEMBLY'),
    ('stage_c_cip_reassembly_end', 'STATE_COMPLETE', 'STAGE_C_REASSEMBLY'),
    ('stage_c_separation_start', 'STATE_RUNNING', 'STAGE_C_CENT_INIT'),
    ('stage_c_init_end', 'STATE_COMPLETE', 'STAGE_C_CENT_INIT'),
    ('stage_c_precool_end', 'STATE_RUNNING', 'STAGE_C_CENTRIFUGATION'),
    ('stage_c_centrifugation_end', 'STATE_COMPLETE', 'STAGE_C_CENTRIFUGATION'),
    ('stage_c_decel_end', 'STATE_COMPLETE', 'STAGE_C_DECEL'),
    ('stage_c_harvest_start', 'PROMPT_LOCKOUT_CONFIRM_BEFORE_HARVEST', 'STAGE_C_HARVEST'),
    ('stage_c_harvest_end', 'PROMPT_DRAIN_CONNECTION_CONFIRM_[AB]', 'STAGE_C_HARVEST'),
    ('stage_c_weighing_end', 'STATE_COMPLETE', 'STAGE_C_HARVEST')
) signals(milestone, code, phase)
