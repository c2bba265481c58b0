-- Per UTC start day and content type (lower-cased, trimmed): distinct sessions, distinct
-- viewers and watch minutes over distinct sessions.
WITH sessions AS (
    SELECT DISTINCT session_id, customer_id, content_type, watch_time_minutes, started_at FROM engagement_sessions
)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day,
       lower(trim(content_type)) AS content_type,
       count(*) AS sessions,
       count(DISTINCT customer_id) AS viewers,
       sum(watch_time_minutes) AS total_watch_minutes
FROM sessions
GROUP BY 1, 2
