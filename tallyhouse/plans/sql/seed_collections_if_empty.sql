WITH offers AS (
    SELECT scan_date, collection, count(ingest_seq) AS offered,
        if(scan_date > (SELECT min(scan_date) FROM user_sessions), 0, offered) AS appended
    FROM (
        SELECT scan_date, unnest((SELECT list(collection) FROM collections)) AS collection
        FROM (SELECT DISTINCT scan_date FROM checked_keys)
    )
    LEFT JOIN checked_keys USING (scan_date, collection)
    GROUP BY scan_date, collection
)
SELECT *, (sum(appended) OVER (PARTITION BY collection ORDER BY scan_date))::BIGINT AS rows_after
FROM offers
