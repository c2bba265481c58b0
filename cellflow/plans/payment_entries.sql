-- Usable payment entries of each customer's latest record, from the raw feed.
-- A history counts only when the untrimmed text is bracketed and, with single
-- quotes made double, valid JSON. An element is a payment when it is an object
-- holding date, status and amount, and the amount is a non-negative number or a
-- string of digits and dots.
WITH latest AS (
    SELECT customer_id, payment_history FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY ingestion_timestamp DESC, record_uuid ASC NULLS LAST,
                     first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone_number NULLS FIRST,
                     age NULLS FIRST, country NULLS FIRST, city NULLS FIRST, operator NULLS FIRST,
                     plan_type NULLS FIRST, monthly_data_gb NULLS FIRST, monthly_bill_usd NULLS FIRST,
                     registration_date NULLS FIRST, status NULLS FIRST, device_brand NULLS FIRST,
                     device_model NULLS FIRST, contracted_services NULLS FIRST, last_payment_date NULLS FIRST,
                     credit_limit NULLS FIRST, data_usage_current_month NULLS FIRST, latitude NULLS FIRST,
                     longitude NULLS FIRST, credit_score NULLS FIRST, payment_history NULLS FIRST) AS rn
        FROM customer_records
        WHERE customer_id IS NOT NULL
    ) AS ranked
    WHERE rn = 1
),
texts AS (
    SELECT customer_id, replace(payment_history, '''', '"') AS js
    FROM latest
    WHERE regexp_matches(payment_history, '^\[.*\]$', 's')
),
elements AS (
    SELECT customer_id, unnest(from_json(js, '["JSON"]')) AS e FROM texts WHERE json_valid(js)
),
kept AS (
    SELECT customer_id, e, json_type(e, '$.amount') AS amount_type, e ->> '$.amount' AS amount_text
    FROM elements
    WHERE json_type(e) = 'OBJECT'
      AND json_exists(e, '$.date') AND json_exists(e, '$.status') AND json_exists(e, '$.amount')
)
SELECT customer_id,
       CASE WHEN regexp_full_match(e ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(e ->> '$.date', '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(e ->> '$.date', '[0-9]{8}')
                THEN CAST(try_strptime(e ->> '$.date', '%Y%m%d') AS DATE) END AS date,
       e ->> '$.status' AS status,
       TRY_CAST(amount_text AS DECIMAL(18, 6)) AS amount
FROM kept
WHERE (amount_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND TRY_CAST(amount_text AS DOUBLE) >= 0)
   OR (amount_type = 'VARCHAR' AND regexp_full_match(amount_text, '[0-9.]+'))
