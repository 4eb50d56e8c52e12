WITH verdicts AS (
    SELECT 'users' AS collection, ingest_seq, scan_date, MAP {
        'user_id': if(user_id IS NULL, 'required', NULL),
        'name': if(name IS NULL, 'required', NULL),
        'email': if(email IS NULL, 'required', NULL),
        'created_at': if(created_at IS NULL, 'required', NULL)} AS rules
    FROM users
    UNION ALL
    SELECT 'products', ingest_seq, scan_date, MAP {
        'product_id': if(product_id IS NULL, 'required', NULL),
        'name': if(name IS NULL, 'required', NULL),
        'category': if(category IS NULL, 'required', NULL),
        'price': CASE WHEN price IS NULL THEN 'required'
            WHEN money IS NULL THEN 'numeric_range' END,
        'created_at': if(created_at IS NULL, 'required', NULL)}
    FROM checked_products
    UNION ALL
    SELECT 'user_sessions', ingest_seq, scan_date, MAP {
        'session_id': if(session_id IS NULL, 'required', NULL),
        'user_id': if(user_id IS NULL, 'required', NULL),
        'start_time': CASE WHEN day IS NULL THEN 'required'
            WHEN day NOT IN (SELECT day FROM calendar) THEN 'partition_range' END,
        'end_time': if(end_time IS NULL, 'required', NULL),
        'session_duration_sec':
            if(end_time <> start_time AND seconds IS NULL, 'numeric_range', NULL)}
    FROM checked_sessions
    UNION ALL
    SELECT 'event_logs', ingest_seq, scan_date, MAP {
        'event_id': if(event_id IS NULL, 'required', NULL),
        'timestamp': CASE WHEN day IS NULL THEN 'required'
            WHEN day NOT IN (SELECT day FROM calendar) THEN 'partition_range' END}
    FROM checked_events
    UNION ALL
    SELECT 'support_tickets', ingest_seq, scan_date, MAP {
        'ticket_id': if(ticket_id IS NULL, 'required', NULL),
        'user_id': if(user_id IS NULL, 'required', NULL),
        'status': if(status IS NULL, 'required', NULL),
        'issue_type': if(issue_type IS NULL, 'required', NULL),
        'created_at': CASE WHEN day IS NULL THEN 'required'
            WHEN day NOT IN (SELECT day FROM calendar) THEN 'partition_range' END,
        'updated_at': if(updated_at IS NULL, 'required', NULL)}
    FROM checked_tickets
)
SELECT collection, ingest_seq, entry.key AS field, scan_date, entry.value AS rule
FROM (SELECT collection, ingest_seq, scan_date, unnest(map_entries(rules)) AS entry FROM verdicts)
WHERE entry.value IS NOT NULL
