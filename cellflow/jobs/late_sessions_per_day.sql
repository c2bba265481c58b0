-- Per UTC start day: distinct sessions, those more than 24 hours late, and the worst delay in hours.
WITH sessions AS (
    SELECT DISTINCT session_id, started_at, received_at FROM engagement_sessions
)
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day,
       count(*) AS n_sessions,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(started_at) > 86400000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(started_at)) / 3600000000.0 AS max_delay_hours
FROM sessions
GROUP BY 1
