-- Customer numbers held by more than one raw record.
SELECT customer_id, count(*) AS n_records
FROM customer_records
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
