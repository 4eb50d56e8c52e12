SELECT to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS hour_start,
    count(DISTINCT (event_id, event_ts)) AS events_cnt, count(*) AS deliveries
FROM checked_events
WHERE fit
GROUP BY hour_start
