SELECT c.day AS activity_date, count(DISTINCT user_id) FILTER (s.day = c.day) AS users_1d,
    count(DISTINCT user_id) FILTER (s.day > c.day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM calendar c
LEFT JOIN (SELECT DISTINCT day, user_id FROM loaded_sessions) s
    ON s.day BETWEEN c.day - 29 AND c.day
GROUP BY c.day
