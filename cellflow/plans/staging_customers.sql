-- The staging table without its run-time column: one latest record per customer, every
-- field cleaned. The mapping is the category vocabulary query (field, raw_value,
-- canonical, n_rows), inserted below.
WITH mapping AS ({category_mapping}),
latest AS (
    SELECT * FROM (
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
cleaned AS (
    SELECT l.*,
           mci.canonical AS city_clean,
           mco.canonical AS country_fuzzy,
           mop.canonical AS operator_clean,
           mpl.canonical AS plan_clean,
           mbr.canonical AS brand_clean,
           lower(trim(l.status)) AS status_norm
    FROM latest AS l
    LEFT JOIN mapping AS mci ON mci.field = 'city' AND mci.raw_value = l.city
    LEFT JOIN mapping AS mco ON mco.field = 'country' AND mco.raw_value = l.country
    LEFT JOIN mapping AS mop ON mop.field = 'operator' AND mop.raw_value = l.operator
    LEFT JOIN mapping AS mpl ON mpl.field = 'plan_type' AND mpl.raw_value = l.plan_type
    LEFT JOIN mapping AS mbr ON mbr.field = 'device_brand' AND mbr.raw_value = l.device_brand
)
SELECT c.customer_id,
       array_to_string(list_transform(regexp_extract_all(lower(trim(c.first_name)), '[\pL\pN]+|[^\pL\pN]+'),
                                      lambda t: upper(t[1]) || t[2:]), '') AS first_name,
       array_to_string(list_transform(regexp_extract_all(lower(trim(c.last_name)), '[\pL\pN]+|[^\pL\pN]+'),
                                      lambda t: upper(t[1]) || t[2:]), '') AS last_name,
       lower(trim(c.email)) AS email,
       trim(c.phone_number) AS phone_number,
       CASE WHEN regexp_full_match(c.age, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 AND TRY_CAST(trim(c.age) AS DOUBLE) BETWEEN 18 AND 110
            THEN CAST(round(TRY_CAST(trim(c.age) AS DECIMAL(38, 35)), 0) AS INTEGER) END AS age,
       CASE WHEN k.country IS NOT NULL THEN k.country
            WHEN c.city_clean IS NULL OR c.city_clean = '' THEN NULL
            ELSE c.country_fuzzy END AS country,
       c.city_clean AS city,
       c.operator_clean AS operator,
       c.plan_clean AS plan_type,
       CASE WHEN regexp_full_match(c.monthly_data_gb, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(c.monthly_data_gb) AS DECIMAL(18, 6)) END AS monthly_data_gb,
       CASE WHEN regexp_full_match(c.monthly_bill_usd, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(c.monthly_bill_usd) AS DECIMAL(18, 6)) END AS monthly_bill_usd,
       CASE
           WHEN regexp_full_match(c.registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(c.registration_date, '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(c.registration_date, '[0-9]{8}')
               THEN CAST(try_strptime(c.registration_date, '%Y%m%d') AS DATE)
           WHEN regexp_matches(c.registration_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
               THEN CAST(try_strptime(left(c.registration_date, 10), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(c.registration_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN
               CASE WHEN CAST(left(c.registration_date, 2) AS INTEGER) <= 12
                         AND CAST(substr(c.registration_date, 4, 2) AS INTEGER) > 12
                    THEN CAST(try_strptime(c.registration_date, '%m-%d-%Y') AS DATE)
                    ELSE CAST(try_strptime(c.registration_date, '%d-%m-%Y') AS DATE) END
       END AS registration_date,
       CASE WHEN s.status IS NOT NULL THEN s.status
            WHEN c.status_norm = '' THEN NULL
            ELSE c.status_norm END AS status,
       c.brand_clean AS device_brand,
       lower(trim(c.device_model)) AS device_model,
       lower(trim(c.contracted_services)) AS contracted_services,
       c.record_uuid,
       CASE WHEN regexp_matches(c.last_payment_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN TRY_CAST(
                regexp_extract(c.last_payment_date, '^([0-9]{4})-', 1) || '-' ||
                lpad(regexp_extract(c.last_payment_date, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-' ||
                lpad(regexp_extract(c.last_payment_date, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0')
                AS DATE) END AS last_payment_date,
       CASE WHEN regexp_full_match(c.credit_limit, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(c.credit_limit) AS DECIMAL(18, 6)) END AS credit_limit,
       CASE WHEN regexp_full_match(c.data_usage_current_month, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
            THEN TRY_CAST(trim(c.data_usage_current_month) AS DECIMAL(18, 6)) END
           AS data_usage_current_month,
       c.latitude,
       c.longitude,
       TRY_CAST(round_even(c.credit_score, 0) AS INTEGER) AS credit_score,
       c.ingestion_timestamp,
       c.payment_history
FROM cleaned AS c
LEFT JOIN status_synonyms AS s ON s.raw_value = c.status_norm
LEFT JOIN city_countries AS k ON k.city = c.city_clean
