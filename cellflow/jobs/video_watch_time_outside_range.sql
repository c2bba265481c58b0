-- Video sessions watched for less than 0 or more than 240 minutes.
SELECT session_id, customer_id, content_type, watch_time_minutes
FROM engagement_sessions
WHERE content_type = 'video' AND (watch_time_minutes < 0 OR watch_time_minutes > 240)
