-- The separation columns of the gold table.
SELECT batch_id, COLUMNS('^stage_c_') FROM batch_process_times_gold
