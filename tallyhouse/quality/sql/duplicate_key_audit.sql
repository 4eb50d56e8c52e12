WITH keys AS (
    SELECT 'users' AS collection, scan_date, count(*) AS copies,
        count(DISTINCT (name, email, created_at)) AS variants
    FROM users WHERE user_id IS NOT NULL GROUP BY scan_date, user_id
    UNION ALL
    SELECT 'products', scan_date, count(*), count(DISTINCT (name, category, price, created_at))
    FROM products WHERE product_id IS NOT NULL GROUP BY scan_date, product_id
    UNION ALL
    SELECT 'user_sessions', scan_date, count(*),
        count(DISTINCT (user_id, end_time, pages_visited, device, actions))
    FROM user_sessions WHERE session_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY scan_date, session_id, start_time
    UNION ALL
    SELECT 'event_logs', scan_date, count(*), count(DISTINCT (event_type, details))
    FROM event_logs WHERE event_id IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY scan_date, event_id, "timestamp"
    UNION ALL
    SELECT 'support_tickets', scan_date, count(*),
        count(DISTINCT (user_id, status, issue_type, messages, updated_at))
    FROM support_tickets WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY scan_date, ticket_id, created_at
)
SELECT collection, scan_date, count(*) AS keys_cnt, count(*) FILTER (copies > 1) AS repeated_keys,
    sum(copies - 1)::BIGINT AS surplus_rows, count(*) FILTER (variants > 1) AS conflicting_keys,
    max(copies) AS max_copies
FROM keys
GROUP BY collection, scan_date
