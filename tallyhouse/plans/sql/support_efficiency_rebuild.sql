SELECT * EXCLUDE (as_of) FROM support_by_scan
WHERE as_of = (SELECT max(scan_date) FROM support_tickets)
