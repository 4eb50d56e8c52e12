WITH shown AS (
    SELECT activity_date, sum(sessions_cnt)::BIGINT AS mart_sessions,
        sum(total_session_duration_sec)::BIGINT AS mart_duration_sec,
        count(*) FILTER (as_of < (SELECT max(scan_date) FROM user_sessions)) AS stale_groups
    FROM activity_mart GROUP BY activity_date
),
stored AS (
    SELECT day AS activity_date, count(*) AS warehouse_sessions,
        sum(seconds)::BIGINT AS warehouse_duration_sec
    FROM loaded_sessions GROUP BY day
)
SELECT activity_date, mart_sessions, warehouse_sessions, mart_duration_sec, warehouse_duration_sec,
    stale_groups
FROM shown JOIN stored USING (activity_date)
