-- Every distinct raw value of the five category fields with its canonical value and row count.
-- Sound code: upper-case, skip leading characters outside A-Z, map letters by the Soundex
-- table and everything else to 0, collapse runs of equal digits, drop the first digit and the
-- zeros, put the first letter in front, pad with zeros or cut to four characters.
WITH raw AS (
    SELECT 'country' AS field, country AS raw_value FROM customer_records
    UNION ALL SELECT 'city', city FROM customer_records
    UNION ALL SELECT 'operator', operator FROM customer_records
    UNION ALL SELECT 'plan_type', plan_type FROM customer_records
    UNION ALL SELECT 'device_brand', device_brand FROM customer_records
),
vocab AS (
    SELECT field, raw_value, count(*) AS n_rows, lower(trim(raw_value)) AS v
    FROM raw
    GROUP BY field, raw_value
),
words AS (
    SELECT field, raw_value, n_rows, v, regexp_replace(upper(v), '^[^A-Z]+', '') AS w FROM vocab
),
coded AS (
    SELECT field, raw_value, n_rows, v,
           CASE WHEN length(w) > 0 THEN
               left(left(w, 1) || replace(substr(regexp_replace(
                   translate(regexp_replace(w, '[^A-Z]', '0', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
                   '(0)+|(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6\7', 'g'), 2), '0', '') || '000', 4)
           END AS code
    FROM words
),
probe_words AS (
    SELECT field, rule_order, target, min_score, regexp_replace(upper(probe), '^[^A-Z]+', '') AS w FROM category_rules
),
probes AS (
    SELECT field, rule_order, target, min_score,
           CASE WHEN length(w) > 0 THEN
               left(left(w, 1) || replace(substr(regexp_replace(
                   translate(regexp_replace(w, '[^A-Z]', '0', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202'),
                   '(0)+|(1)+|(2)+|(3)+|(4)+|(5)+|(6)+', '\1\2\3\4\5\6\7', 'g'), 2), '0', '') || '000', 4)
           END AS code
    FROM probe_words
),
scored AS (
    SELECT c.field, c.raw_value, p.rule_order, p.target
    FROM coded AS c
    JOIN probes AS p ON p.field = c.field
    WHERE coalesce(
              CAST(substr(c.code, 1, 1) = substr(p.code, 1, 1) AS INTEGER)
            + CAST(substr(c.code, 2, 1) = substr(p.code, 2, 1) AS INTEGER)
            + CAST(substr(c.code, 3, 1) = substr(p.code, 3, 1) AS INTEGER)
            + CAST(substr(c.code, 4, 1) = substr(p.code, 4, 1) AS INTEGER), 0) >= p.min_score
),
first_match AS (
    SELECT field, raw_value, arg_min(target, rule_order) AS target FROM scored GROUP BY field, raw_value
)
SELECT c.field, c.raw_value,
       CASE WHEN c.v IS NULL THEN NULL ELSE coalesce(m.target, c.v) END AS canonical,
       c.n_rows
FROM coded AS c
LEFT JOIN first_match AS m ON m.field = c.field AND m.raw_value IS NOT DISTINCT FROM c.raw_value
