-- Raw records whose customer number is missing.
SELECT record_uuid, ingestion_timestamp
FROM customer_records
WHERE customer_id IS NULL
