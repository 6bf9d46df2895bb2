-- Squared Mahalanobis distances, with the 3x3 covariance matrix inverted by its cofactors.
WITH lots AS (
    SELECT batch_id, line, list(ln(hours) ORDER BY step) AS v,
           first(start_time ORDER BY step) < DATE '2026-03-01' AS in_baseline
    FROM batch_stage_durations
    WHERE step LIKE 'STAGE%' AND quality = 'ok' AND hours > 0
    GROUP BY 1, 2
    HAVING count(*) = 3
), baseline AS (
    SELECT count(*) AS n, avg(v[1]) AS ma, avg(v[2]) AS mb, avg(v[3]) AS mc,
           var_samp(v[1]) AS aa, var_samp(v[2]) AS bb, var_samp(v[3]) AS cc,
           covar_samp(v[1], v[2]) AS ab, covar_samp(v[1], v[3]) AS ac, covar_samp(v[2], v[3]) AS bc
    FROM lots
    WHERE in_baseline
), scored AS (
    SELECT batch_id, line, v[1] - ma AS a, v[2] - mb AS b, v[3] - mc AS c,
           aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det,
           if(n >= 4 AND det > 1e-12 * aa * bb * cc,
              (a * a * (bb * cc - bc * bc) + b * b * (aa * cc - ac * ac) + c * c * (aa * bb - ab * ab)
               + 2 * a * b * (ac * bc - ab * cc) + 2 * a * c * (ab * bc - ac * bb) + 2 * b * c * (ab * ac - aa * bc))
              / det, NULL) AS score
    FROM lots, baseline
    WHERE NOT in_baseline
)
SELECT batch_id, line, score, (score > 14.16)::INT AS special_cause_flag FROM scored
