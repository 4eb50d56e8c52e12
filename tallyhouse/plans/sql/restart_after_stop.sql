SELECT phase, strftime(day, '%Y-%m') AS month, count(*) AS tickets_cnt,
    count(*) FILTER (status <> 'closed') AS open_tickets_cnt,
    sum(messages_count)::BIGINT AS messages_total
FROM (
    SELECT 'resumed' AS phase, day, status, messages_count FROM loaded_tickets
    UNION ALL
    SELECT 'stopped', day, status, messages_count FROM taken_tickets
    WHERE scan_date < (SELECT max(scan_date) FROM support_tickets)
    QUALIFY scan_date = max(scan_date) OVER (PARTITION BY ticket_id, created_at)
)
GROUP BY phase, month
