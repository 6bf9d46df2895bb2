-- The ten longest plausible waits of each kind per month.
SELECT date_trunc('month', start_time)::DATE AS month_start, step,
       (row_number() OVER (PARTITION BY month_start, step ORDER BY hours DESC, batch_id))::INT AS idle_rank,
       batch_id, line, start_time, hours
FROM batch_stage_durations
WHERE step NOT LIKE 'STAGE%' AND quality = 'ok'
QUALIFY idle_rank <= 10
