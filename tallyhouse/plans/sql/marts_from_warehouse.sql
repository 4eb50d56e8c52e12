WITH groups AS (
    SELECT *, dense_rank() OVER (PARTITION BY mart ORDER BY as_of DESC) AS age
    FROM (
        SELECT 'user_activity_daily' AS mart, as_of, activity_date AS mart_date, [user_id] AS name,
            sessions_cnt AS size
        FROM activity_by_scan
        UNION ALL
        SELECT 'support_efficiency_daily', as_of, report_date, [issue_type, status], tickets_cnt
        FROM support_by_scan
    )
),
stored AS (
    SELECT 'pending' AS phase, mart, mart_date, size FROM groups WHERE age = 2
    UNION ALL
    SELECT 'loaded', mart, mart_date, arg_min(size, age)
    FROM groups WHERE age <= 2 GROUP BY mart, mart_date, name
)
SELECT phase, mart, mart_date, count(*) AS groups_cnt, sum(size)::BIGINT AS records
FROM stored GROUP BY phase, mart, mart_date
