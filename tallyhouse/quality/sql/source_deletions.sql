WITH stored AS (
    SELECT collection, id, key_time, max(seen) AS last_seen
    FROM (
        SELECT *, max(scan_date) OVER (PARTITION BY collection, object_id) AS seen FROM checked_keys
    )
    GROUP BY ALL HAVING bool_or(fit)
),
gone AS (
    SELECT collection, id, key_time AS micros, last_seen, min(scan_date) AS missing_since
    FROM stored JOIN (SELECT DISTINCT collection, scan_date FROM checked_keys) USING (collection)
    WHERE scan_date > last_seen
    GROUP BY ALL
)
SELECT collection, id,
    if(collection IN ('users', 'products'), NULL, make_timestamptz(micros)) AS key_time,
    last_seen, missing_since
FROM gone
WHERE collection NOT IN ('user_sessions', 'event_logs') OR micros >= epoch_us(missing_since - 61)
