-- Customers behind at least one percent of all distinct sessions, with their session counts.
WITH sessions AS (
    SELECT DISTINCT session_id, customer_id FROM engagement_sessions
),
total AS (
    SELECT count(*) AS t FROM sessions
)
SELECT customer_id, count(*) AS est_sessions
FROM sessions
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 0.01 * (SELECT t FROM total)
