-- Raw records that carry a customer number.
SELECT customer_id, record_uuid, ingestion_timestamp
FROM customer_records
WHERE customer_id IS NOT NULL
