-- Stage averages, with precipitation divided by the effective number of vessels that take its lots.
WITH vessels AS (
    SELECT line, batch_id, first(equipment_unit ORDER BY event_time, equipment_unit) AS vessel
    FROM lot_master JOIN milestone_matches USING (batch_id)
    WHERE milestone = 'stage_b_process_start' AND event_time >= DATE '2026-01-01'
    GROUP BY ALL
), shares AS (
    SELECT line, count(*) / sum(count(*)) OVER (PARTITION BY line) AS lot_share FROM vessels GROUP BY line, vessel
), sharing AS (
    SELECT line, 'STAGE_B' AS step, count(*) AS in_use, 1 / sum(lot_share * lot_share) AS effective
    FROM shares
    GROUP BY 1
)
SELECT line, step, avg_hours, coalesce(in_use, 1) AS vessel_count, coalesce(effective, 1) AS effective_vessels,
       avg_hours / effective_vessels AS normalized_hours,
       (normalized_hours = max(normalized_hours) OVER (PARTITION BY line))::INT AS is_constraint
FROM process_step_average LEFT JOIN sharing USING (line, step)
