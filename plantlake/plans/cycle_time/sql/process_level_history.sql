-- Cuts each stage's lots in two where that removes the most squared error, and again within the halves, while it pays.
WITH RECURSIVE series AS (
    SELECT line, step, batch_id, start_time, round(hours * 3600)::BIGINT AS seconds
    FROM batch_stage_durations
    WHERE step LIKE 'STAGE%' AND hours BETWEEN 0 AND 150
), surrounded AS (
    SELECT *, row_number() OVER lots - 1 AS n, abs(seconds - lag(seconds) OVER lots) AS distance,
           quantile_disc(seconds, 0.5) OVER (lots ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS middle
    FROM series
    WINDOW lots AS (PARTITION BY line, step ORDER BY start_time, batch_id)
), steadied AS (
    SELECT *, greatest(middle - ceil(2 * sd), least(middle + ceil(2 * sd), seconds)) AS x
    FROM (SELECT *, greatest(median(distance) OVER (PARTITION BY line, step) / 0.954, 1) AS sd FROM surrounded)
), stretches AS (
    SELECT line, step, 0::BIGINT AS low, count(*) AS high, sd * sd * 4 * ln(count(*)) AS needed
    FROM steadied
    GROUP BY line, step, sd
    UNION ALL
    SELECT line, step, unnest([low, n]), unnest([n, high]), needed
    FROM (
        SELECT *
        FROM (
            SELECT line, step, low, high, needed, n, (n - low) * (high - n) / (high - low) * pow(
                       avg(x) OVER (lots ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - avg(x) OVER (lots ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 2) AS merit
            FROM stretches JOIN steadied USING (line, step)
            WHERE n >= low AND n < high
            WINDOW lots AS (PARTITION BY line, step, low ORDER BY n)
        )
        WHERE least(n - low, high - n) >= 5 AND merit > needed
        QUALIFY row_number() OVER (PARTITION BY line, step, low ORDER BY merit DESC, n) = 1
    )
), rough AS (
    SELECT line, step, low, avg(x) AS later, lag(avg(x)) OVER in_turn AS earlier,
           least((count(*) - 5) // 2, 5) AS ahead, lag(least((count(*) - 5) // 2, 5)) OVER in_turn AS back
    FROM (SELECT line, step, low, min(high) AS high FROM stretches GROUP BY ALL) JOIN steadied USING (line, step)
    WHERE n >= low AND n < high
    GROUP BY line, step, low
    WINDOW in_turn AS (PARTITION BY line, step ORDER BY low)
), moves AS (
    -- Each cut then goes to the place nearby where the lots before it fit the earlier mean best.
    SELECT line, step, low, n, coalesce(sum(pow(x - earlier, 2) - pow(x - later, 2)) OVER passed, 0) AS misfit
    FROM rough JOIN steadied USING (line, step)
    WHERE n = low OR n BETWEEN low - back AND low + ahead
    WINDOW passed AS (PARTITION BY line, step, low ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), runs AS (
    SELECT line, step, cut AS low, lead(cut) OVER (PARTITION BY line, step ORDER BY cut) AS high
    FROM (SELECT line, step, first(n ORDER BY misfit, n) AS cut FROM moves GROUP BY line, step, low)
)
SELECT line, step, arg_min(batch_id, n) AS onset_batch_id, arg_min(start_time, n) AS onset_time, count(*) AS lot_count,
       avg(x) / 3600 AS level_hours, (avg(x) - lag(avg(x)) OVER in_turn) / 3600 AS change_hours,
       (lead(low) OVER in_turn IS NULL)::INT AS is_current
FROM runs JOIN steadied USING (line, step)
WHERE n >= low AND (n < high OR high IS NULL)
GROUP BY line, step, low
WINDOW in_turn AS (PARTITION BY line, step ORDER BY low)
