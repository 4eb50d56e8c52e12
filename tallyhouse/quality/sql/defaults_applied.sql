WITH fields(collection, scan_date, field, missing, lookalike) AS (
    SELECT 'user_sessions', scan_date, 'pages_visited', pages_visited IS NULL,
        len(pages_visited) = 0
    FROM user_sessions
    UNION ALL
    SELECT 'user_sessions', scan_date, 'actions', actions IS NULL, len(actions) = 0
    FROM user_sessions
    UNION ALL
    SELECT 'user_sessions', scan_date, 'device.type', device.type IS NULL, device.type = 'unknown'
    FROM user_sessions
    UNION ALL
    SELECT 'event_logs', scan_date, 'event_type', event_type IS NULL, event_type = 'unknown'
    FROM event_logs
    UNION ALL
    SELECT 'event_logs', scan_date, 'details.page', details.page IS NULL, false FROM event_logs
    UNION ALL
    SELECT 'support_tickets', scan_date, 'messages', messages IS NULL, len(messages) = 0
    FROM support_tickets
)
SELECT collection, scan_date, field, count(*) AS rows_cnt, count(*) FILTER (missing) AS missing_cnt,
    count(*) FILTER (lookalike) AS lookalike_cnt
FROM fields
GROUP BY collection, scan_date, field
