-- Raw records breaking at least one rule, with the sorted list of rules broken.
WITH tagged AS (
    SELECT record_uuid, customer_id, ingestion_timestamp,
           list_sort(list_filter([
               CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
               CASE WHEN age IS NOT NULL AND NOT (
                        regexp_full_match(age, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                        AND coalesce(TRY_CAST(trim(age) AS DOUBLE) BETWEEN 18 AND 110, false))
                    THEN 'bad_age' END,
               CASE WHEN registration_date IS NOT NULL AND (CASE
                        WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            THEN try_strptime(registration_date, '%Y-%m-%d')
                        WHEN regexp_full_match(registration_date, '[0-9]{8}')
                            THEN try_strptime(registration_date, '%Y%m%d')
                        WHEN regexp_matches(registration_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
                            THEN try_strptime(left(registration_date, 10), '%Y-%m-%d')
                        WHEN regexp_full_match(registration_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN
                            CASE WHEN CAST(left(registration_date, 2) AS INTEGER) <= 12
                                      AND CAST(substr(registration_date, 4, 2) AS INTEGER) > 12
                                 THEN try_strptime(registration_date, '%m-%d-%Y')
                                 ELSE try_strptime(registration_date, '%d-%m-%Y') END
                    END) IS NULL THEN 'bad_registration_date' END,
               CASE WHEN monthly_bill_usd IS NOT NULL AND NOT (
                        regexp_full_match(monthly_bill_usd, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                        AND TRY_CAST(trim(monthly_bill_usd) AS DECIMAL(18, 6)) IS NOT NULL)
                    THEN 'bad_bill' END,
               CASE WHEN payment_history IS NOT NULL AND NOT (
                        regexp_matches(payment_history, '^\[.*\]$', 's')
                        AND coalesce(json_valid(replace(payment_history, chr(39), '"')), false))
                    THEN 'bad_payment_history' END
           ], lambda r: r IS NOT NULL)) AS reasons
    FROM customer_records
)
SELECT record_uuid, customer_id, ingestion_timestamp, reasons FROM tagged WHERE len(reasons) > 0
