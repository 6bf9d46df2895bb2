-- After the last load, the stored table equals a full build.
SELECT * FROM badge_activity_sessions
