-- Each cleaning batch's chain of parents, walked link by link.
WITH RECURSIVE walk(origin, target, seen) AS (
    SELECT batch_id, parent_id, [batch_id] FROM cleaning_parents WHERE is_cleaning
    UNION ALL
    SELECT origin, parent_id, list_append(seen, batch_id)
    FROM walk JOIN cleaning_parents ON batch_id = target AND is_cleaning
    WHERE NOT list_contains(seen, batch_id)
)
SELECT origin AS cip_batch_id, own.parent_id,
       CASE WHEN target IS NULL THEN 'unreported' WHEN reached.is_cleaning THEN 'cycle'
            WHEN NOT reached.is_cleaning THEN 'resolved' ELSE 'unknown_parent' END AS outcome,
       if(outcome = 'resolved', target, NULL) AS root_batch_id, if(outcome = 'resolved', len(seen), NULL)::INT AS hops
FROM walk
JOIN cleaning_parents own ON own.batch_id = origin
LEFT JOIN cleaning_parents reached ON reached.batch_id = target
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(seen) DESC) = 1
