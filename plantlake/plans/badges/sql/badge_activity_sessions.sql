-- Sessions under the reporting rules.
SELECT * EXCLUDE (documented) FROM classified_sessions WHERE NOT documented
