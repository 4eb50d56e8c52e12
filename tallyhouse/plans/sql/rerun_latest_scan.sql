SELECT strftime(day, '%Y-%m') AS month, to_timestamp(epoch(stamped)) AS source_loaded_at,
    count(*) AS events_cnt, 0::BIGINT AS changed_cnt
FROM (
    SELECT day,
        scan_date + (scan_date = (SELECT max(scan_date) FROM event_logs))::INTEGER AS stamped
    FROM loaded_events
)
GROUP BY month, source_loaded_at
