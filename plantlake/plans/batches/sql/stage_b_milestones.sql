-- The precipitation columns of the gold table.
SELECT batch_id, COLUMNS('^stage_b_') FROM batch_process_times_gold
