-- Shorten one micro step on each of the three routes that it lies on, and see how long the longest route is then.
WITH targeted AS (
    SELECT *, list_position(['STAGE_A', 'STAGE_B', 'STAGE_C'], step) AS stage,
           quantile_cont(CASE WHEN estimated = 0 THEN duration_seconds END, 0.2)
               OVER (PARTITION BY line, step, micro_step) AS target_seconds
    FROM micro_step_critical_path
), placed AS (
    SELECT *, (CASE WHEN micro_step = 'cip' THEN stage <= route ELSE stage >= route END)::INT AS on_route
    FROM (SELECT *, unnest([1, 2, 3]) AS route FROM targeted)
), summed AS (
    SELECT *, sum(on_route * duration_seconds) OVER (PARTITION BY batch_id, route) AS route_length FROM placed
), tried AS (
    SELECT batch_id, line, step, micro_step, is_critical, duration_seconds, target_seconds,
           max(route_length) - max(route_length - on_route * duration_seconds) AS drag,
           max(route_length) - max(route_length - on_route * greatest(duration_seconds - target_seconds, 0)) AS gain
    FROM summed
    GROUP BY ALL
)
SELECT line, step, micro_step, count(*) AS lots, sum(is_critical)::BIGINT AS critical_lots,
       avg(duration_seconds) AS avg_duration_seconds, target_seconds, avg(drag) AS avg_drag_seconds,
       avg(gain) AS avg_gain_seconds,
       (rank() OVER (PARTITION BY line ORDER BY round(sum(gain), 3) / count(*) DESC))::INT AS gain_rank
FROM tried
GROUP BY line, step, micro_step, target_seconds
