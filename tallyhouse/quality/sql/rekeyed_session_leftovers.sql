SELECT session_id, start_time, user_id, object_id, scan_date AS last_scan_date,
    first_value(session_id) OVER newest AS new_session_id,
    first_value(start_time) OVER newest AS new_start_time
FROM loaded_sessions
WINDOW newest AS (PARTITION BY object_id ORDER BY scan_date DESC, ingest_seq)
QUALIFY scan_date < first_value(scan_date) OVER newest
