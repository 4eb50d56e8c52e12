SELECT ticket_id, created_at, (row_number() OVER scans)::INTEGER AS version, status, issue_type,
    scan_date AS valid_from, lead(scan_date) OVER scans AS valid_to
FROM (
    SELECT * FROM taken_tickets
    QUALIFY [status, issue_type] IS DISTINCT FROM
        lag([status, issue_type]) OVER (PARTITION BY ticket_id, created_at ORDER BY scan_date)
)
WINDOW scans AS (PARTITION BY ticket_id, created_at ORDER BY scan_date)
