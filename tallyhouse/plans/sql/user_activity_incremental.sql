WITH aged AS (
    SELECT *, (sessions_cnt, total_session_duration_sec, pages_visited_total, actions_total) AS sums
    FROM activity_by_scan
    JOIN (
        SELECT scan_date AS as_of, row_number() OVER (ORDER BY scan_date DESC) AS age
        FROM user_sessions GROUP BY scan_date
    ) USING (as_of)
)
SELECT activity_date, user_id,
    CASE WHEN earlier.age IS NULL THEN 'insert' WHEN later.age IS NULL THEN 'delete' ELSE 'update'
    END AS change,
    later.sessions_cnt, later.total_session_duration_sec, later.pages_visited_total,
    later.actions_total
FROM (SELECT * FROM aged WHERE age = 2) earlier
FULL JOIN (SELECT * FROM aged WHERE age = 1) later USING (activity_date, user_id)
WHERE earlier.sums IS DISTINCT FROM later.sums
