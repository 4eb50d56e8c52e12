WITH arrivals AS (
    SELECT day, min(scan_date) AS scan_date FROM checked_events WHERE fit
    GROUP BY event_id, event_ts, day
),
scans AS (
    SELECT scan_date, lag(scan_date) OVER (ORDER BY scan_date) AS previous
    FROM event_logs GROUP BY scan_date
),
late AS (
    SELECT scan_date, day AS event_date, count(*) AS late_events
    FROM arrivals JOIN scans USING (scan_date)
    WHERE day < previous
    GROUP BY scan_date, day
)
SELECT *, (
    SELECT count(*) FROM arrivals a WHERE a.day = late.event_date AND a.scan_date < late.scan_date
) AS known_before
FROM late
