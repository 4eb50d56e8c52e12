SELECT day AS activity_date, device_type, count(*) AS sessions_cnt,
    count(DISTINCT user_id) AS users_cnt,
    ((sign(sum(seconds)) * ((200 * abs(sum(seconds)) + count(*)) // (2 * count(*))))::BIGINT
        * 0.01)::DECIMAL(12, 2) AS avg_session_duration_sec,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS session_share
FROM loaded_sessions
GROUP BY day, device_type
