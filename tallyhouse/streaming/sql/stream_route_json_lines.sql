SELECT scan_date, coalesce(c.collection, 'quarantine') AS route, count(*) AS lines_cnt,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM json_lines l LEFT JOIN collections c ON l.collection = c.collection AND doc IS NOT NULL
GROUP BY scan_date, route
