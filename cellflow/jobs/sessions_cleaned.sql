SELECT DISTINCT session_id, customer_id, lower(trim(content_type, ' ')) AS content_type,
       CASE WHEN lower(trim(content_type, ' ')) = 'video' AND NOT (watch_time_minutes BETWEEN 0 AND 240) THEN NULL
            ELSE watch_time_minutes END AS watch_time_minutes,
       lower(trim(network, ' ')) AS network, started_at, received_at
FROM engagement_sessions
