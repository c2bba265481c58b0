-- Statuses mapped through the synonym table; blank gives NULL, unknown words pass through normalized.
SELECT r.record_uuid,
       r.status AS status_raw,
       CASE
           WHEN s.status IS NOT NULL THEN s.status
           WHEN lower(trim(r.status)) = '' THEN NULL
           ELSE lower(trim(r.status))
       END AS status
FROM customer_records AS r
LEFT JOIN status_synonyms AS s ON s.raw_value = lower(trim(r.status))
