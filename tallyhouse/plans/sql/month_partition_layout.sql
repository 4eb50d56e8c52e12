WITH stored AS (
    SELECT DISTINCT collection AS table_name, id, key_time,
        strftime(make_timestamp(key_time), '%Y-%m') AS month
    FROM checked_keys WHERE fit
),
declared AS (
    SELECT unnest(['user_sessions', 'event_logs', 'support_tickets']) AS table_name, month
    FROM (SELECT DISTINCT strftime(day, '%Y-%m') AS month FROM calendar)
)
SELECT table_name, month, count(key_time) AS row_count,
    make_timestamptz(min(key_time)) AS first_time, make_timestamptz(max(key_time)) AS last_time
FROM declared LEFT JOIN stored USING (table_name, month)
GROUP BY table_name, month
