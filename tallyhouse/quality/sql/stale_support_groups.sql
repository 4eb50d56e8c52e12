SELECT report_date, issue_type, status, as_of AS last_refreshed, tickets_cnt, open_tickets_cnt
FROM support_mart
WHERE as_of < (SELECT max(scan_date) FROM support_tickets)
