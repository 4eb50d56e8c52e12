WITH named_users(reference, id) AS (
    SELECT 'user_sessions.user_id', user_id FROM loaded_sessions
    UNION ALL
    SELECT 'support_tickets.user_id', user_id FROM loaded_tickets
    UNION ALL
    SELECT 'event_logs.details.user_id', details.user_id FROM loaded_events
)
SELECT reference, id AS missing_id, count(*) AS rows_cnt
FROM (
    SELECT reference, id FROM named_users ANTI JOIN loaded_users ON id = user_id
    UNION ALL
    SELECT 'event_logs.details.product_id', details.product_id
    FROM loaded_events ANTI JOIN loaded_products p ON details.product_id = p.product_id
)
WHERE id IS NOT NULL
GROUP BY reference, id
