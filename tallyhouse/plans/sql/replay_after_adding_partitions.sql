SELECT event_id, event_ts, strftime(day, '%Y-%m') AS month, known_type AS event_type,
    details.page AS page_url
FROM checked_events
WHERE NOT fit AND event_id IS NOT NULL AND day BETWEEN DATE '2023-12-01' AND DATE '2024-06-30'
QUALIFY row_number() OVER (PARTITION BY event_id, event_ts ORDER BY scan_date DESC, ingest_seq) = 1
