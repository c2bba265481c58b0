-- Leading year-month-day of the last payment text as a date.
SELECT record_uuid,
       last_payment_date AS last_payment_raw,
       CASE WHEN regexp_matches(last_payment_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(
                regexp_extract(last_payment_date, '^([0-9]{4})-', 1) || '-' ||
                lpad(regexp_extract(last_payment_date, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-' ||
                lpad(regexp_extract(last_payment_date, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0')
                AS DATE)
       END AS last_payment_date
FROM customer_records
