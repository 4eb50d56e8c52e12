WITH keys AS (
    SELECT collection, bool_or(fit) AS stored, bool_or(latest) AS seen,
        bool_or(latest AND fit) AS fresh
    FROM (
        SELECT *, scan_date = max(scan_date) OVER (PARTITION BY collection) AS latest
        FROM checked_keys
    )
    WHERE id IS NOT NULL AND key_time IS NOT NULL
    GROUP BY collection, id, key_time
)
SELECT collection, count(*) FILTER (stored) AS warehouse_rows,
    count(*) FILTER (fresh) AS current_rows,
    count(*) FILTER (stored AND seen AND NOT fresh) AS outdated_rows,
    count(*) FILTER (stored AND NOT seen) AS gone_rows,
    count(*) FILTER (seen AND NOT stored) AS never_loaded
FROM collections LEFT JOIN keys USING (collection)
GROUP BY collection
