-- Walks through each stage's lots with one cumulative sum per direction, and reports the first that passes 4.5.
WITH RECURSIVE scored AS MATERIALIZED (
    SELECT f.*, start_time, greatest(-3, least(3, (f.hours - baseline_mean) / baseline_sd)) AS score,
           row_number() OVER (PARTITION BY f.line, step ORDER BY start_time, batch_id) AS n
    FROM process_drift_flags f JOIN batch_stage_durations USING (batch_id, step)
    WHERE baseline_sd > 0
), walk AS (
    SELECT DISTINCT line, step, unnest([1, -1]) AS sign, 0::BIGINT AS n, 0::DOUBLE AS total, 0::BIGINT AS onset
    FROM scored
    UNION ALL
    SELECT w.line, w.step, sign, s.n, greatest(0, total + sign * score - 1), if(total > 0, onset, s.n)
    FROM walk w JOIN scored s ON s.line = w.line AND s.step = w.step AND s.n = w.n + 1
), alarms AS (
    SELECT line, step, min(n) AS alarm, arg_min(onset, n) AS onset, arg_min(sign, n) AS sign
    FROM walk
    WHERE total > 4.5
    GROUP BY ALL
)
SELECT line, step, count(*) AS lot_count, max(CASE sign WHEN 1 THEN 'slower' WHEN -1 THEN 'faster' END) AS direction,
       max(batch_id) FILTER (n = onset) AS onset_batch_id, max(start_time) FILTER (n = onset) AS onset_time,
       max(batch_id) FILTER (n = alarm) AS alarm_batch_id,
       avg(hours - baseline_mean) FILTER (n BETWEEN onset AND alarm) AS change_hours
FROM scored LEFT JOIN alarms USING (line, step)
GROUP BY ALL
