-- First and last names lower-cased, trimmed of spaces, with the first character of every
-- run of letters or digits upper-cased.
SELECT record_uuid,
       array_to_string(list_transform(regexp_extract_all(lower(trim(first_name)), '[\pL\pN]+|[^\pL\pN]+'),
                                      lambda t: upper(t[1]) || t[2:]), '') AS first_name,
       array_to_string(list_transform(regexp_extract_all(lower(trim(last_name)), '[\pL\pN]+|[^\pL\pN]+'),
                                      lambda t: upper(t[1]) || t[2:]), '') AS last_name
FROM customer_records
