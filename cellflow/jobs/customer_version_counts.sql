-- Customers sent more than once, with rows, distinct record ids and load span.
SELECT customer_id,
       count(*) AS n_rows,
       count(DISTINCT record_uuid) AS n_versions,
       min(ingestion_timestamp) AS first_loaded,
       max(ingestion_timestamp) AS last_loaded
FROM customer_records
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
