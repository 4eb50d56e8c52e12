WITH scans AS (
    SELECT collection, scan_date, count(*) AS rows_read, count(*) FILTER (NOT fit) AS rejected,
        count(DISTINCT (id, key_time)) FILTER (fit) AS taken,
        count(DISTINCT (id, key_time)) FILTER (fit AND scan_date = first_fit) AS inserted
    FROM (
        SELECT *,
            min(scan_date) FILTER (fit) OVER (PARTITION BY collection, id, key_time) AS first_fit
        FROM checked_keys
    )
    GROUP BY collection, scan_date
)
SELECT collection, scan_date, rows_read, rejected, rows_read - rejected - taken AS duplicates,
    inserted, taken - inserted AS updated,
    (sum(inserted) OVER (PARTITION BY collection ORDER BY scan_date))::BIGINT AS rows_after
FROM scans
