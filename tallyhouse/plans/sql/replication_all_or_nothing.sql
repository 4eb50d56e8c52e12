WITH examined AS (
    SELECT * FROM checked_keys
    QUALIFY id IS NULL OR key_time IS NULL
        OR ingest_seq = min(ingest_seq) OVER (PARTITION BY collection, scan_date, id, key_time)
),
loads AS (
    SELECT collection, scan_date, count(*) FILTER (NOT fit) AS violations
    FROM examined GROUP BY collection, scan_date
),
stored AS (
    SELECT collection, min(scan_date) AS since
    FROM examined JOIN loads USING (collection, scan_date)
    WHERE violations = 0
    GROUP BY collection, id, key_time
)
SELECT collection, scan_date, if(violations = 0, 'committed', 'aborted') AS outcome, violations,
    count(*) FILTER (since <= scan_date) AS rows_after
FROM loads LEFT JOIN stored USING (collection)
GROUP BY collection, scan_date, violations
