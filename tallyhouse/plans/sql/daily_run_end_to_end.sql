SELECT 'dds.' || collection AS table_name,
    count(DISTINCT (id, key_time)) FILTER (fit) AS row_count, row_count AS records
FROM collections LEFT JOIN checked_keys USING (collection)
GROUP BY collection
UNION ALL
SELECT 'mart.user_activity_daily', count(*), coalesce(sum(sessions_cnt), 0)::BIGINT
FROM activity_mart
UNION ALL
SELECT 'mart.support_efficiency_daily', count(*), coalesce(sum(tickets_cnt), 0)::BIGINT
FROM support_mart
