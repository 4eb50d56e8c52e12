SELECT session_id, start_time, user_id,
    to_json(coalesce(pages_visited, []))::VARCHAR AS pages_visited_json,
    to_json(coalesce(actions, []))::VARCHAR AS actions_json
FROM loaded_sessions
