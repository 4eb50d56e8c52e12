SELECT session_id, user_id, start_time, end_time, seconds AS session_duration_sec,
    pages_visited_count, actions_count, device_type,
    coalesce(pages_visited, []) AS pages_visited, coalesce(actions, []) AS actions,
    to_timestamp(epoch(scan_date)) AS source_loaded_at
FROM loaded_sessions
