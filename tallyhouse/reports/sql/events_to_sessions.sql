SELECT event_id, event_ts, e.user_id, if(event_ts <= end_time, session_id, NULL) AS session_id,
    if(event_ts <= end_time, start_time, NULL) AS session_start
FROM (SELECT event_id, event_ts, details.user_id AS user_id FROM loaded_events) e
ASOF LEFT JOIN (
    SELECT user_id, session_id, start_time, end_time FROM loaded_sessions
    QUALIFY session_id = max(session_id) OVER (PARTITION BY user_id, start_time)
) s ON e.user_id = s.user_id AND event_ts >= start_time
