WITH closed AS (
    SELECT strftime(day, '%Y-%m') AS month, issue_type, hours, hundredths,
        count(*) OVER (PARTITION BY month, issue_type ORDER BY hours) AS at_or_below,
        count(*) OVER (PARTITION BY month, issue_type) AS n
    FROM loaded_tickets WHERE status = 'closed'
)
SELECT month, issue_type, n AS closed_cnt,
    ((sign(sum(hundredths)) * ((2 * abs(sum(hundredths)) + n) // (2 * n)))::BIGINT
        * 0.01)::DECIMAL(12, 2) AS avg_hours,
    min(hours) FILTER (2 * at_or_below >= n) AS median_hours,
    min(hours) FILTER (10 * at_or_below >= 9 * n) AS p90_hours
FROM closed
GROUP BY month, issue_type, n
