-- Three routes lead through a lot: by the cleaning of stage A alone, of A and B, or of all three stages.
-- A micro step's total float is by how much the longest route through it falls short of the longest of all.
WITH measured AS (
    SELECT batch_id, step, micro_step, line, list_position(['STAGE_A', 'STAGE_B', 'STAGE_C'], step) AS stage,
           100 * stage + list_position(['cip', 'init', 'fill', 'transfer', 'rinse', 'receive', 'ph', 'buffer', 'aging',
                                        'send', 'precool', 'spin', 'decel', 'harvest', 'weigh'], micro_step) AS place,
           CASE WHEN hours BETWEEN 0 AND 150 THEN date_diff('second', start_time, end_time) END AS seconds
    FROM batch_step_fact
), timed AS (
    SELECT *, coalesce(seconds, median(seconds) OVER (PARTITION BY line, step, micro_step), 0)::DOUBLE AS takes
    FROM measured
), routed AS (
    SELECT *, sum(takes) OVER (PARTITION BY batch_id, route) AS route_length,
           sum(takes) OVER along - takes AS reached_after, lead(place) OVER along AS next_place
    FROM (SELECT *, unnest([1, 2, 3]) AS route FROM timed)
    WHERE CASE WHEN micro_step = 'cip' THEN stage <= route ELSE stage >= route END
    WINDOW along AS (PARTITION BY batch_id, route ORDER BY place)
), scheduled AS (
    SELECT batch_id, place, max(reached_after) AS earliest, max(route_length) AS longest,
           max(max(route_length)) OVER (PARTITION BY batch_id) AS path_seconds
    FROM routed
    GROUP BY batch_id, place
), followed AS (
    SELECT r.batch_id, r.place, min(s.earliest) AS next_start
    FROM routed r LEFT JOIN scheduled s ON s.batch_id = r.batch_id AND s.place = r.next_place
    GROUP BY ALL
)
SELECT batch_id, step, micro_step, line, takes AS duration_seconds, (seconds IS NULL)::INT AS estimated,
       earliest AS earliest_start_seconds, path_seconds, path_seconds - longest AS total_float_seconds,
       coalesce(next_start, path_seconds) - earliest - takes AS free_float_seconds,
       (longest = path_seconds)::INT AS is_critical
FROM timed JOIN scheduled USING (batch_id, place) JOIN followed USING (batch_id, place)
