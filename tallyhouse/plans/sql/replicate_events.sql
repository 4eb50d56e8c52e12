SELECT event_id, event_ts, known_type AS event_type, details.page AS page_url,
    to_timestamp(epoch(scan_date)) AS source_loaded_at
FROM loaded_events
