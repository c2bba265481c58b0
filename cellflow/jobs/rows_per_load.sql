-- Raw rows per load (rows sharing one ingestion time).
SELECT ingestion_timestamp AS load_time, count(*) AS row_count
FROM customer_records
GROUP BY ingestion_timestamp
