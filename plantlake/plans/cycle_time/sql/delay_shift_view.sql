-- Delays of known lots per line, stage and shift.
SELECT s.line, step, shift_start, shift, count(*) AS delay_count,
       sum(if(source_system = 'floor', delay_minutes, 0))::BIGINT AS floor_minutes,
       sum(if(source_system = 'erp', delay_minutes, 0))::BIGINT AS erp_minutes,
       avg(sum(delay_minutes)) OVER (PARTITION BY s.line, step ORDER BY shift_start ROWS 6 PRECEDING)
           AS rolling_avg_minutes,
       coalesce(max(f.drift_flag), 0) AS drift_flag
FROM delay_unification
JOIN batch_stage_durations s USING (batch_id, step)
LEFT JOIN process_drift_flags f USING (batch_id, step)
JOIN roster_shifts ON delay_start >= shift_start AND delay_start < shift_end
GROUP BY 1, 2, 3, 4
