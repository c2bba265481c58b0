-- Integer ages from 18 to 110, tested before rounding half away from zero.
SELECT record_uuid,
       age AS age_raw,
       CASE WHEN regexp_full_match(age, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                 AND TRY_CAST(trim(age) AS DOUBLE) BETWEEN 18 AND 110
            THEN CAST(round(TRY_CAST(trim(age) AS DECIMAL(38, 35)), 0) AS INTEGER)
       END AS age
FROM customer_records
