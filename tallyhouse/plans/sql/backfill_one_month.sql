SELECT day AS activity_date, count(*) AS sessions_cnt, count(*) FILTER (latest) AS backfilled_cnt,
    sum(seconds)::BIGINT AS total_session_duration_sec
FROM (
    SELECT *
    FROM (
        SELECT *, scan_date = (SELECT max(scan_date) FROM user_sessions) AS latest
        FROM taken_sessions
    )
    WHERE NOT latest OR strftime(day, '%Y-%m') = '2024-03'
    QUALIFY scan_date = max(scan_date) OVER (PARTITION BY session_id, start_time)
)
GROUP BY day
