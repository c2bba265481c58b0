-- Each session once (resends repeat the whole row).
SELECT DISTINCT session_id, customer_id, content_type, watch_time_minutes, network, started_at, received_at
FROM engagement_sessions
