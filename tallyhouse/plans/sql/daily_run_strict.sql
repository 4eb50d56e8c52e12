WITH examined AS (
    SELECT * FROM checked_keys
    QUALIFY id IS NULL OR key_time IS NULL
        OR ingest_seq = min(ingest_seq) OVER (PARTITION BY collection, scan_date, id, key_time)
),
aborts AS (SELECT DISTINCT collection, scan_date FROM examined WHERE NOT fit),
days AS (SELECT DISTINCT scan_date AS as_of FROM checked_keys),
stored AS (
    SELECT as_of, collection, arg_max(ingest_seq, scan_date) AS ingest_seq
    FROM examined ANTI JOIN aborts USING (collection, scan_date) JOIN days ON scan_date <= as_of
    GROUP BY as_of, collection, id, key_time
),
groups AS (
    SELECT 'mart.user_activity_daily' AS table_name, as_of AS refreshed, day, [user_id] AS name,
        count(*) AS records
    FROM stored JOIN checked_sessions USING (ingest_seq)
    WHERE collection = 'user_sessions' GROUP BY ALL
    UNION ALL
    SELECT 'mart.support_efficiency_daily', as_of, day, [issue_type, status], count(*)
    FROM stored JOIN checked_tickets USING (ingest_seq)
    WHERE collection = 'support_tickets' GROUP BY ALL
),
published AS (
    SELECT as_of, 'dds.' || collection AS table_name, 1 AS records FROM stored
    UNION ALL
    SELECT as_of, table_name, arg_max(records, refreshed)
    FROM groups JOIN days ON refreshed <= as_of
    GROUP BY as_of, table_name, day, name
),
tables AS (
    SELECT 'dds.' || collection AS table_name FROM collections
    UNION ALL VALUES ('mart.user_activity_daily'), ('mart.support_efficiency_daily')
),
outcomes AS (
    SELECT as_of, table_name, if(collection IS NULL, 'committed', 'aborted') AS outcome
    FROM days CROSS JOIN tables
    LEFT JOIN aborts ON scan_date = as_of AND 'dds.' || collection = table_name
)
SELECT as_of AS scan_date, table_name, outcome, count(published.records) AS row_count,
    coalesce(sum(published.records), 0)::BIGINT AS records
FROM outcomes LEFT JOIN published USING (as_of, table_name)
GROUP BY as_of, table_name, outcome
