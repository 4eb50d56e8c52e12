SELECT * EXCLUDE (micros),
    (sign(micros) * ((abs(micros) + 18000000) // 36000000) * 0.01)::DECIMAL(10, 2)
        AS resolution_hours
FROM (
    SELECT doc ->> 'ticket_id' AS ticket_id, doc ->> 'user_id' AS user_id,
        doc ->> 'status' AS status, doc ->> 'issue_type' AS issue_type,
        coalesce(json_array_length(doc, '$.messages'), 0)::INTEGER AS messages_count,
        try_cast(doc ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
        try_cast(doc ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at,
        epoch_us(updated_at) - epoch_us(created_at) AS micros
    FROM json_documents
    WHERE collection = 'support_tickets'
        AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00Z'
        AND created_at < TIMESTAMPTZ '2024-05-01 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, created_at ORDER BY scan_date DESC, ingest_seq) = 1
)
