-- One record per customer: latest load, then the smallest record id (NULL last).
SELECT customer_id, record_uuid, ingestion_timestamp
FROM (
    SELECT customer_id, record_uuid, ingestion_timestamp,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY ingestion_timestamp DESC, record_uuid ASC NULLS LAST) AS rn
    FROM customer_records
    WHERE customer_id IS NOT NULL
) AS ranked
WHERE rn = 1
