WITH groups AS (
    SELECT 'user_activity_daily' AS mart, as_of, activity_date AS day, [user_id] AS name,
        sessions_cnt AS records
    FROM activity_by_scan
    UNION ALL
    SELECT 'support_efficiency_daily', as_of, report_date, [issue_type, status], tickets_cnt
    FROM support_by_scan
),
scans AS (
    SELECT 'user_activity_daily' AS mart, scan_date FROM user_sessions
    UNION
    SELECT 'support_efficiency_daily', scan_date FROM support_tickets
),
refreshes AS (
    SELECT *, (
        SELECT max(s.scan_date) FROM scans s WHERE s.mart = r.mart AND s.scan_date <= r.scan_date
    ) AS state
    FROM (
        SELECT scan_date, unnest(['user_activity_daily', 'support_efficiency_daily']) AS mart
        FROM (SELECT DISTINCT scan_date FROM scans)
    ) r
),
stored AS (
    SELECT scan_date, mart, min(as_of) = scan_date AS is_new,
        sum(records) FILTER (as_of = state) AS backing
    FROM refreshes JOIN groups USING (mart)
    WHERE as_of <= scan_date
    GROUP BY scan_date, mart, day, name
)
SELECT scan_date, mart, coalesce(sum(backing), 0)::BIGINT AS records,
    count(*) FILTER (is_new) AS inserted, count(backing) FILTER (NOT is_new) AS updated,
    count(is_new) - count(backing) AS stale, count(is_new) AS rows_after
FROM refreshes LEFT JOIN stored USING (scan_date, mart)
GROUP BY scan_date, mart
