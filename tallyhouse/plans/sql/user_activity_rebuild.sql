SELECT * EXCLUDE (as_of) FROM activity_by_scan
WHERE as_of = (SELECT max(scan_date) FROM user_sessions)
