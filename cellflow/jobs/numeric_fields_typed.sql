-- Money and volume text as decimal(18,6) (NULL unless it is number text), coordinates unchanged,
-- credit score rounded half to even.
SELECT record_uuid,
       CASE WHEN regexp_full_match(monthly_data_gb, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(monthly_data_gb) AS DECIMAL(18, 6)) END AS monthly_data_gb,
       CASE WHEN regexp_full_match(monthly_bill_usd, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(monthly_bill_usd) AS DECIMAL(18, 6)) END AS monthly_bill_usd,
       CASE WHEN regexp_full_match(credit_limit, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(credit_limit) AS DECIMAL(18, 6)) END AS credit_limit,
       CASE WHEN regexp_full_match(data_usage_current_month, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(data_usage_current_month) AS DECIMAL(18, 6)) END AS data_usage_current_month,
       latitude,
       longitude,
       TRY_CAST(round_even(credit_score, 0) AS INTEGER) AS credit_score
FROM customer_records
