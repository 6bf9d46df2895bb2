-- Headline measures over employee-item pairs, per site and overall.
WITH pairs AS (
    SELECT site_code, employee_id, bool_and(is_qualified) AS held, bool_or(is_overdue) AS late
    FROM current_records
    WHERE in_scope
    GROUP BY site_code, employee_id, training_item_id
)
SELECT site_code, count(*) AS pair_count, count(*) FILTER (held) AS qualified_pairs,
       100 * qualified_pairs / nullif(pair_count, 0) AS pct_pairs_qualified,
       count(DISTINCT employee_id) AS employee_count, count(DISTINCT employee_id) FILTER (late) AS employees_overdue,
       employee_count - count(DISTINCT employee_id) FILTER (NOT held) AS employees_fully_qualified,
       100 * employees_fully_qualified / nullif(employee_count, 0) AS pct_fully_qualified
FROM pairs
GROUP BY ROLLUP (site_code)
