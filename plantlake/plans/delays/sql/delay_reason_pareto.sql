-- Each step's reasons ranked by minutes lost.
WITH reasons AS (
    SELECT d.step, coalesce(r.reason_code, 'UNCODED') AS reason_code, count(*) AS delay_count,
           count(DISTINCT d.batch_id) AS lot_count, sum(d.delay_minutes)::BIGINT AS total_minutes
    FROM delay_unification d LEFT JOIN delay_reason_upsert r USING (source_system, delay_id)
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranked)::INT AS reason_rank,
       total_minutes / nullif(sum(total_minutes) OVER (PARTITION BY step), 0) AS share,
       sum(total_minutes) OVER ranked / nullif(sum(total_minutes) OVER (PARTITION BY step), 0) AS cumulative_share
FROM reasons
WINDOW ranked AS (PARTITION BY step ORDER BY total_minutes DESC, reason_code)
