-- Per log and event date: its rows, the loads that brought them, and the rows of the log's reader on that date.
WITH logged AS (
    SELECT 'badge_access_event' AS source_table, swipe_timestamp::DATE AS event_date, loaded_at FROM badge_access_event
    UNION ALL
    SELECT 'manufacturing_event_log', event_time::DATE, loaded_at FROM manufacturing_event_log
), archived AS (
    SELECT source_table, event_date, count(*) AS row_count,
           count(DISTINCT [loaded_at < DATE '2026-03-01', loaded_at < DATE '2026-04-01']) AS load_count
    FROM logged
    GROUP BY ALL
), used AS (
    SELECT 'badge_access_event' AS source_table, point_time::DATE AS event_date, count(*) AS window_rows
    FROM badge_pathing_points
    GROUP BY ALL
    UNION ALL
    SELECT 'manufacturing_event_log', event_time::DATE, count(*)
    FROM batch_events_normalized
    WHERE date_trunc('month', event_time) = DATE '2026-02-01'
    GROUP BY ALL
)
SELECT source_table, event_date, row_count, load_count, coalesce(window_rows, 0) AS window_rows
FROM archived LEFT JOIN used USING (source_table, event_date)
