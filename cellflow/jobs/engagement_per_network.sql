-- Per network and content type (lower-cased, trimmed): distinct sessions, distinct viewers,
-- total and mean watch minutes.
WITH sessions AS (
    SELECT DISTINCT session_id, customer_id, content_type, watch_time_minutes, network FROM engagement_sessions
)
SELECT lower(trim(network)) AS network,
       lower(trim(content_type)) AS content_type,
       count(*) AS n_sessions,
       count(DISTINCT customer_id) AS n_viewers,
       sum(watch_time_minutes) AS total_watch_minutes,
       avg(watch_time_minutes) AS avg_watch_minutes
FROM sessions
GROUP BY 1, 2
