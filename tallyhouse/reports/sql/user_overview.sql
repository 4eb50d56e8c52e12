SELECT user_id, email, coalesce(sessions, 0) AS sessions_cnt,
    coalesce(total_seconds, 0)::BIGINT AS total_session_duration_sec, last_session_at,
    coalesce(tickets, 0) AS tickets_cnt, coalesce(still_open, 0) AS open_tickets_cnt
FROM loaded_users
LEFT JOIN (
    SELECT user_id, count(*) AS sessions, sum(seconds) AS total_seconds,
        max(start_time) AS last_session_at
    FROM loaded_sessions GROUP BY user_id
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS tickets, count(*) FILTER (status <> 'closed') AS still_open
    FROM loaded_tickets GROUP BY user_id
) USING (user_id)
