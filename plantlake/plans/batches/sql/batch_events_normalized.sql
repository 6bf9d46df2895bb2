-- Normalized events of the reporting window.
SELECT * FROM event_history WHERE event_time >= DATE '2026-01-01'
