SELECT ticket_id, user_id, status, issue_type, messages_count, created_at, updated_at,
    hours AS resolution_hours, to_timestamp(epoch(scan_date)) AS source_loaded_at
FROM loaded_tickets
