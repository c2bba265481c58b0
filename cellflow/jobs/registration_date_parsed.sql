-- Registration dates parsed by the shape of the (untrimmed) text.
SELECT record_uuid,
       registration_date AS registration_raw,
       CASE
           WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(registration_date, '[0-9]{8}')
               THEN CAST(try_strptime(registration_date, '%Y%m%d') AS DATE)
           WHEN regexp_matches(registration_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
               THEN CAST(try_strptime(left(registration_date, 10), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(registration_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN
               CASE WHEN CAST(left(registration_date, 2) AS INTEGER) <= 12
                         AND CAST(substr(registration_date, 4, 2) AS INTEGER) > 12
                    THEN CAST(try_strptime(registration_date, '%m-%d-%Y') AS DATE)
                    ELSE CAST(try_strptime(registration_date, '%d-%m-%Y') AS DATE)
               END
       END AS registration_date
FROM customer_records
