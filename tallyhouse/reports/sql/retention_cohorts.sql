WITH cohorts AS (
    SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM loaded_sessions GROUP BY user_id
)
SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS week_number,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM loaded_sessions JOIN cohorts USING (user_id)
GROUP BY cohort_week, week_number, cohort_users
