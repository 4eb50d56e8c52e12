SELECT strftime(day, '%Y-%m') AS month, user_id, count(DISTINCT day)::INTEGER AS active_days,
    count(*) AS sessions_cnt, sum(seconds)::BIGINT AS total_session_duration_sec,
    ((sign(sum(seconds)) * ((200 * abs(sum(seconds)) + count(*)) // (2 * count(*))))::BIGINT
        * 0.01)::DECIMAL(12, 2) AS avg_session_duration_sec,
    sum(pages_visited_count)::BIGINT AS pages_visited_total,
    sum(actions_count)::BIGINT AS actions_total
FROM loaded_sessions
GROUP BY month, user_id
