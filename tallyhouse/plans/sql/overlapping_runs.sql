SELECT strftime(day, '%Y-%m') AS month, count(*) AS sessions_cnt, 0::BIGINT AS lost_updates,
    count(*) AS mart_sessions
FROM loaded_sessions
GROUP BY month
