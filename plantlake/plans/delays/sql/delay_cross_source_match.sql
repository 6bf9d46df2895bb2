-- Walks through each lot and stage's overlapping reports, best first, and pairs those that are both still free.
WITH RECURSIVE spans AS MATERIALIZED (
    SELECT *, delay_start + to_minutes(delay_minutes) AS delay_end FROM delay_unification
), candidates AS MATERIALIZED (
    SELECT batch_id, step, f.delay_id AS floor_id, e.delay_id AS erp_id,
           least(f.delay_end, e.delay_end) - greatest(f.delay_start, e.delay_start) AS shared,
           row_number() OVER (PARTITION BY batch_id, step ORDER BY shared DESC, floor_id, erp_id) AS n
    FROM spans f JOIN spans e USING (batch_id, step)
    WHERE f.source_system = 'floor' AND e.source_system = 'erp' AND shared > INTERVAL 0 SECOND
), walk AS (
    SELECT batch_id, step, n, [floor_id] AS floor_ids, [erp_id] AS erp_ids FROM candidates WHERE n = 1
    UNION ALL
    SELECT c.batch_id, c.step, c.n,
           if(floor_id IN floor_ids OR erp_id IN erp_ids, floor_ids, list_append(floor_ids, floor_id)),
           if(floor_id IN floor_ids OR erp_id IN erp_ids, erp_ids, list_append(erp_ids, erp_id))
    FROM walk w JOIN candidates c ON c.batch_id = w.batch_id AND c.step = w.step AND c.n = w.n + 1
), pairs AS (
    SELECT DISTINCT unnest(floor_ids) AS delay_id, unnest(erp_ids) AS partner FROM walk
), floor_side AS (
    SELECT * FROM spans LEFT JOIN pairs USING (delay_id) WHERE source_system = 'floor'
), matched AS (
    SELECT f.delay_id AS floor_delay_id, e.delay_id AS erp_delay_id,
           coalesce(f.batch_id, e.batch_id) AS batch_id, coalesce(f.step, e.step) AS step,
           least(f.delay_start, e.delay_start) AS delay_start, greatest(f.delay_end, e.delay_end) AS delay_end,
           coalesce(f.delay_minutes, 0) + coalesce(e.delay_minutes, 0) AS reported_minutes
    FROM floor_side f FULL JOIN (SELECT * FROM spans WHERE source_system = 'erp') e ON e.delay_id = f.partner
)
SELECT *, date_diff('second', delay_start, delay_end) / 60 AS net_minutes FROM matched
