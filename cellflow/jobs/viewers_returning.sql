WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', started_at) AS DATE) AS month
    FROM engagement_sessions WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
), firsts AS (
    SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS size FROM firsts GROUP BY cohort_month
)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS months_since, count(*) AS viewers,
       CAST((20000 * count(*) + s.size) // (2 * s.size) / 100 AS DECIMAL(38, 2)) AS retention_pct
FROM months AS m JOIN firsts AS f ON f.customer_id = m.customer_id JOIN sizes AS s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, m.month, s.size
