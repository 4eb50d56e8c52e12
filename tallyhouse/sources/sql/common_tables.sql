-- The warehouse's rules, for the statements that restate the jobs. Per collection:
--   checked_*  every scanned row, its derived columns and whether it is fit
--   taken_*    the row that each scan's load takes for a key
--   loaded_*   the row that is left once all scans are in
-- The json_* tables do the same for the exported lines.
WITH
checked_users AS (
    SELECT *,
        user_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL
            AND created_at IS NOT NULL AS fit
    FROM users
),
checked_products AS (
    SELECT *,
        try_cast(round(try_cast(price::VARCHAR AS DECIMAL(38, 24)), 2) AS DECIMAL(12, 2)) AS money,
        product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
            AND money IS NOT NULL AND created_at IS NOT NULL AS fit
    FROM products
),
checked_sessions AS (
    SELECT *,
        make_timestamp(epoch_us(start_time))::DATE AS day,
        try_cast((epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS INTEGER) AS seconds,
        coalesce(len(pages_visited), 0)::INTEGER AS pages_visited_count,
        coalesce(len(actions), 0)::INTEGER AS actions_count,
        coalesce(device.type, 'unknown') AS device_type,
        session_id IS NOT NULL AND user_id IS NOT NULL AND seconds IS NOT NULL
            AND day BETWEEN DATE '2024-01-01' AND DATE '2024-04-30' AS fit
    FROM user_sessions
),
checked_events AS (
    SELECT *,
        "timestamp" AS event_ts,
        make_timestamp(epoch_us("timestamp"))::DATE AS day,
        coalesce(event_type, 'unknown') AS known_type,
        event_id IS NOT NULL AND day IS NOT NULL
            AND day BETWEEN DATE '2024-01-01' AND DATE '2024-04-30' AS fit
    FROM event_logs
),
checked_tickets AS (
    SELECT *,
        make_timestamp(epoch_us(created_at))::DATE AS day,
        epoch_us(updated_at) - epoch_us(created_at) AS micros,
        sign(micros) * ((abs(micros) + 18000000) // 36000000) AS hundredths,
        (hundredths * 0.01)::DECIMAL(10, 2) AS hours,
        coalesce(len(messages), 0)::INTEGER AS messages_count,
        ticket_id IS NOT NULL AND user_id IS NOT NULL AND status IS NOT NULL
            AND issue_type IS NOT NULL AND micros IS NOT NULL
            AND day BETWEEN DATE '2024-01-01' AND DATE '2024-04-30' AS fit
    FROM support_tickets
),
checked_keys AS (
    SELECT 'users' AS collection, scan_date, ingest_seq, fit, user_id AS id, 0::BIGINT AS key_time,
        object_id
    FROM checked_users
    UNION ALL
    SELECT 'products', scan_date, ingest_seq, fit, product_id, 0, object_id FROM checked_products
    UNION ALL
    SELECT 'user_sessions', scan_date, ingest_seq, fit, session_id, epoch_us(start_time), object_id
    FROM checked_sessions
    UNION ALL
    SELECT 'event_logs', scan_date, ingest_seq, fit, event_id, epoch_us(event_ts), object_id
    FROM checked_events
    UNION ALL
    SELECT 'support_tickets', scan_date, ingest_seq, fit, ticket_id, epoch_us(created_at), object_id
    FROM checked_tickets
),
collections AS (
    SELECT unnest(['users', 'products', 'user_sessions', 'event_logs', 'support_tickets'])
        AS collection
),
calendar AS (
    SELECT DATE '2024-01-01' + n::INTEGER AS day FROM range(121) AS days(n)
),

taken_products AS (
    SELECT * FROM checked_products WHERE fit
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY scan_date, product_id)
),
taken_sessions AS (
    SELECT * FROM checked_sessions WHERE fit
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY scan_date, session_id, start_time)
),
taken_tickets AS (
    SELECT * FROM checked_tickets WHERE fit
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY scan_date, ticket_id, created_at)
),

loaded_users AS (
    SELECT DISTINCT ON (user_id) * FROM checked_users WHERE fit
    ORDER BY scan_date DESC, ingest_seq
),
loaded_products AS (
    SELECT * FROM taken_products QUALIFY scan_date = max(scan_date) OVER (PARTITION BY product_id)
),
loaded_sessions AS (
    SELECT * FROM taken_sessions
    QUALIFY scan_date = max(scan_date) OVER (PARTITION BY session_id, start_time)
),
loaded_events AS (
    SELECT * FROM checked_events WHERE fit
    QUALIFY row_number() OVER (
        PARTITION BY event_id, event_ts ORDER BY scan_date DESC, ingest_seq) = 1
),
loaded_tickets AS (
    SELECT * FROM taken_tickets
    QUALIFY scan_date = max(scan_date) OVER (PARTITION BY ticket_id, created_at)
),

-- The groups of each mart after each scan (as_of), and what upserting them in turn leaves.
activity_by_scan AS (
    SELECT as_of, day AS activity_date, user_id,
        count(*)::INTEGER AS sessions_cnt,
        sum(seconds)::BIGINT AS total_session_duration_sec,
        ((sign(sum(seconds)) * ((200 * abs(sum(seconds)) + count(*)) // (2 * count(*))))::BIGINT
            * 0.01)::DECIMAL(12, 2) AS avg_session_duration_sec,
        sum(pages_visited_count)::INTEGER AS pages_visited_total,
        sum(actions_count)::INTEGER AS actions_total
    FROM (
        SELECT as_of, day, user_id, seconds, pages_visited_count, actions_count
        FROM taken_sessions
        JOIN (SELECT DISTINCT scan_date AS as_of FROM user_sessions) ON scan_date <= as_of
        QUALIFY scan_date = max(scan_date) OVER (PARTITION BY as_of, session_id, start_time)
    )
    GROUP BY as_of, day, user_id
),
support_by_scan AS (
    SELECT as_of, day AS report_date, issue_type, status,
        count(*)::INTEGER AS tickets_cnt,
        ((sign(sum(hundredths)) * ((2 * abs(sum(hundredths)) + count(*)) // (2 * count(*))))::BIGINT
            * 0.01)::DECIMAL(12, 2) AS avg_resolution_hours,
        (count(*) FILTER (status <> 'closed'))::INTEGER AS open_tickets_cnt
    FROM (
        SELECT as_of, day, issue_type, status, hundredths
        FROM taken_tickets
        JOIN (SELECT DISTINCT scan_date AS as_of FROM support_tickets) ON scan_date <= as_of
        QUALIFY scan_date = max(scan_date) OVER (PARTITION BY as_of, ticket_id, created_at)
    )
    GROUP BY as_of, day, issue_type, status
),
activity_mart AS (
    SELECT * FROM activity_by_scan
    QUALIFY as_of = max(as_of) OVER (PARTITION BY activity_date, user_id)
),
support_mart AS (
    SELECT * FROM support_by_scan
    QUALIFY as_of = max(as_of) OVER (PARTITION BY report_date, issue_type, status)
),

-- Every document field: its JSON type, and whether it is required.
json_fields(collection, path, kind, required) AS (
    VALUES
        ('users', 'user_id', 'text', true),
        ('users', 'name', 'text', true),
        ('users', 'email', 'text', true),
        ('users', 'created_at', 'time', true),
        ('products', 'product_id', 'text', true),
        ('products', 'name', 'text', true),
        ('products', 'category', 'text', true),
        ('products', 'price', 'number', true),
        ('products', 'created_at', 'time', true),
        ('user_sessions', 'session_id', 'text', true),
        ('user_sessions', 'user_id', 'text', true),
        ('user_sessions', 'start_time', 'time', true),
        ('user_sessions', 'end_time', 'time', true),
        ('user_sessions', 'pages_visited', 'array', false),
        ('user_sessions', 'pages_visited[*]', 'text', false),
        ('user_sessions', 'device', 'object', false),
        ('user_sessions', 'device.type', 'text', false),
        ('user_sessions', 'actions', 'array', false),
        ('user_sessions', 'actions[*]', 'text', false),
        ('event_logs', 'event_id', 'text', true),
        ('event_logs', 'timestamp', 'time', true),
        ('event_logs', 'event_type', 'text', false),
        ('event_logs', 'details', 'object', false),
        ('event_logs', 'details.page', 'text', false),
        ('event_logs', 'details.product_id', 'text', false),
        ('event_logs', 'details.user_id', 'text', false),
        ('support_tickets', 'ticket_id', 'text', true),
        ('support_tickets', 'user_id', 'text', true),
        ('support_tickets', 'status', 'text', true),
        ('support_tickets', 'issue_type', 'text', true),
        ('support_tickets', 'messages', 'array', false),
        ('support_tickets', 'messages[*]', 'object', false),
        ('support_tickets', 'messages[*].sender', 'text', false),
        ('support_tickets', 'messages[*].message', 'text', false),
        ('support_tickets', 'messages[*].timestamp', 'time', false),
        ('support_tickets', 'created_at', 'time', true),
        ('support_tickets', 'updated_at', 'time', true)
),
json_lines AS (
    SELECT ingest_seq, scan_date, collection, body, count(*) AS deliveries,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM export_lines
    GROUP BY ingest_seq, scan_date, collection, body
),
json_values AS (
    SELECT ingest_seq, regexp_replace(node.fullkey[3:], '\[\d+\]', '[*]', 'g') AS path, node.type,
        node.value ->> '$' AS text
    FROM json_lines, json_tree(doc) node
    WHERE node.type <> 'NULL'
),
json_verdicts AS (
    SELECT ingest_seq,
        bool_or(type IS NOT NULL AND NOT CASE kind
            WHEN 'text' THEN type = 'VARCHAR'
            WHEN 'number' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'time' THEN try_cast(text AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(
                text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            ELSE type = upper(kind) END) AS mistyped,
        bool_or(required AND type IS NULL) AS incomplete
    FROM json_lines JOIN json_fields USING (collection)
    LEFT JOIN json_values USING (ingest_seq, path)
    WHERE doc IS NOT NULL
    GROUP BY ingest_seq
),
json_documents AS MATERIALIZED (
    SELECT ingest_seq, scan_date, collection, doc
    FROM json_lines JOIN json_verdicts USING (ingest_seq)
    WHERE NOT mistyped AND NOT incomplete
)
