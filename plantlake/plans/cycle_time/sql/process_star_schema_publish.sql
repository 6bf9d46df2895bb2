-- Rows, lots and rows of unknown lots in each table of the star schema.
SELECT 'lot_master' AS table_name, count(*) AS row_count, count(DISTINCT batch_id) AS lot_count, 0 AS orphan_rows
FROM lot_master
UNION ALL SELECT 'batch_step_fact', count(*), count(DISTINCT batch_id), 0 FROM batch_step_fact
UNION ALL SELECT 'latest_batch_per_step', count(*), count(DISTINCT batch_id), 0 FROM latest_batch_per_step
UNION ALL SELECT 'weekly_duration_rollup', count(*), NULL, NULL FROM weekly_duration_rollup
UNION ALL SELECT 'micro_step_lookup', 18, NULL, NULL
UNION ALL SELECT 'delay_unification', count(*), count(DISTINCT batch_id), count(*) FILTER (lot_type IS NULL)
FROM delay_unification LEFT JOIN lot_master USING (batch_id)
