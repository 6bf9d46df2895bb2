-- Stages with an uncoded delay, or with an hour or more of overrun that no reported delay explains.
WITH reported AS (
    SELECT d.batch_id, d.step, count(*) AS delays, sum(d.delay_minutes) AS minutes,
           count(*) FILTER (reason_code IS NULL) AS uncoded
    FROM delay_unification d LEFT JOIN delay_reason_upsert USING (source_system, delay_id)
    GROUP BY ALL
)
SELECT batch_id, step, s.line, start_time, end_time, float_taken_seconds + float_overspent_seconds AS overrun_seconds,
       coalesce(delays, 0) AS delay_count, coalesce(minutes, 0)::BIGINT AS reported_minutes,
       coalesce(uncoded, 0) AS uncoded_delays,
       if(overrun_seconds < 60 * reported_minutes, 0, overrun_seconds - 60 * reported_minutes) AS unexplained_seconds
FROM batch_stage_durations s LEFT JOIN batch_float USING (batch_id, step) LEFT JOIN reported USING (batch_id, step)
WHERE step LIKE 'STAGE%' AND (uncoded_delays > 0 OR unexplained_seconds >= 3600)
