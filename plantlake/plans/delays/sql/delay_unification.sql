-- The latest valid report of each delay.
SELECT * EXCLUDE (received_at)
FROM valid_delay_reports
QUALIFY row_number() OVER (PARTITION BY source_system, delay_id ORDER BY received_at DESC, message_id DESC) = 1
