WITH keyed AS (
    SELECT ingest_seq, collection, doc, doc ->> id_field AS id,
        epoch_us(try_cast(doc ->> time_field AS TIMESTAMPTZ)) AS key_time
    FROM json_documents JOIN (
        VALUES
            ('users', 'user_id', NULL),
            ('products', 'product_id', NULL),
            ('user_sessions', 'session_id', 'start_time'),
            ('event_logs', 'event_id', 'timestamp'),
            ('support_tickets', 'ticket_id', 'created_at')
    ) key_fields(collection, id_field, time_field) USING (collection)
),
fit AS (
    SELECT ingest_seq, (id, coalesce(key_time, 0)) AS key
    FROM keyed
    WHERE coalesce(make_timestamp(key_time)::DATE BETWEEN '2024-01-01' AND '2024-04-30', true)
        AND CASE collection
            WHEN 'products' THEN abs(try_cast(doc ->> 'price' AS DECIMAL(38, 24))) < 9999999999.995
            WHEN 'user_sessions' THEN
                (epoch_us(try_cast(doc ->> 'end_time' AS TIMESTAMPTZ)) - key_time) // 1000000
                    BETWEEN -2147483648 AND 2147483647
            ELSE true END
),
lines AS (
    SELECT collection, scan_date, key,
        scan_date = min(scan_date) OVER (PARTITION BY collection, key) AS is_new
    FROM export_lines JOIN collections USING (collection) LEFT JOIN fit USING (ingest_seq)
),
counts AS (
    SELECT collection, scan_date,
        count(*) AS rows_read,
        count(*) - count(key) AS rejected,
        count(key) - count(DISTINCT key) AS duplicates,
        count(DISTINCT key) FILTER (is_new) AS inserted,
        count(DISTINCT key) FILTER (NOT is_new) AS updated
    FROM lines GROUP BY collection, scan_date
)
SELECT *, (sum(inserted) OVER (PARTITION BY collection ORDER BY scan_date))::BIGINT AS rows_after
FROM counts
UNION ALL
SELECT 'unknown_collection', scan_date, count(*), count(*), 0, 0, 0, 0
FROM export_lines ANTI JOIN collections USING (collection)
GROUP BY scan_date
