-- Email, device model and service list trimmed and lower-cased; phone trimmed.
SELECT record_uuid,
       lower(trim(email)) AS email,
       trim(phone_number) AS phone_number,
       lower(trim(device_model)) AS device_model,
       lower(trim(contracted_services)) AS contracted_services
FROM customer_records
