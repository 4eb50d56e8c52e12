SELECT doc ->> 'event_id' AS event_id, try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ) AS event_ts,
    coalesce(doc ->> 'event_type', 'unknown') AS event_type, doc ->> '$.details.page' AS page_url,
    to_timestamp(epoch(scan_date)) AS source_loaded_at
FROM json_documents
WHERE collection = 'event_logs'
    AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00Z'
    AND event_ts < TIMESTAMPTZ '2024-05-01 00:00:00Z'
QUALIFY row_number() OVER (PARTITION BY event_id, event_ts ORDER BY scan_date DESC, ingest_seq) = 1
