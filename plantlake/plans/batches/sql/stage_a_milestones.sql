-- The thaw columns of the gold table.
SELECT batch_id, COLUMNS('^stage_a_') FROM batch_process_times_gold
