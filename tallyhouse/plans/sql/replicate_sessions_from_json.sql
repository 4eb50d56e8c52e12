SELECT doc ->> 'session_id' AS session_id, doc ->> 'user_id' AS user_id,
    try_cast(doc ->> 'start_time' AS TIMESTAMPTZ) AS start_time,
    try_cast(doc ->> 'end_time' AS TIMESTAMPTZ) AS end_time,
    try_cast((epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS INTEGER)
        AS session_duration_sec,
    coalesce(json_array_length(doc, '$.pages_visited'), 0)::INTEGER AS pages_visited_count,
    coalesce(json_array_length(doc, '$.actions'), 0)::INTEGER AS actions_count,
    coalesce(doc ->> '$.device.type', 'unknown') AS device_type
FROM json_documents
WHERE collection = 'user_sessions' AND session_duration_sec IS NOT NULL
    AND start_time >= TIMESTAMPTZ '2024-01-01 00:00:00Z'
    AND start_time < TIMESTAMPTZ '2024-05-01 00:00:00Z'
QUALIFY row_number() OVER (
    PARTITION BY session_id, start_time ORDER BY scan_date DESC, ingest_seq) = 1
