-- Sessions under the documented rules.
SELECT * EXCLUDE (documented) FROM classified_sessions WHERE documented
