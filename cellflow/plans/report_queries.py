"""SQL statements of the silver dimensions and the gold reports that SQL states exactly.

Run-time columns (processed_at, report_generated_at) are left out: they hold the
time of the run. Each statement reads a relation named ``staging`` holding the
staging table; the payment reports also read ``payments`` (the usable payment
entries) and the band reports ``score_bands``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def staging_sql(category_mapping_sql: str) -> str:
    """The staging table (without processed_at) from the raw feed and rule tables."""
    return (_HERE / "staging_customers.sql").read_text().replace("{category_mapping}", category_mapping_sql)


# Dimension and fact tables built from ``staging``.
LOCATIONS = """
SELECT city, country, row_number() OVER (ORDER BY country, city) AS location_id
FROM (SELECT DISTINCT city, country FROM staging WHERE city IS NOT NULL AND country IS NOT NULL) AS pairs
"""

DEVICES = """
SELECT device_brand, device_model, row_number() OVER (ORDER BY device_brand, device_model) AS device_id
FROM (SELECT DISTINCT device_brand, device_model FROM staging
      WHERE device_brand IS NOT NULL AND device_model IS NOT NULL) AS pairs
"""

CUSTOMERS = f"""
SELECT s.customer_id, s.first_name, s.last_name, s.email, s.phone_number, s.age, l.location_id, d.device_id,
       s.registration_date, s.status, s.credit_score, s.operator, s.monthly_data_gb, s.monthly_bill_usd,
       s.last_payment_date, s.credit_limit, s.data_usage_current_month, s.plan_type, s.ingestion_timestamp
FROM staging AS s
LEFT JOIN ({LOCATIONS}) AS l ON l.city = s.city AND l.country = s.country
LEFT JOIN ({DEVICES}) AS d ON d.device_brand = s.device_brand AND d.device_model = s.device_model
"""

SERVICES = """
SELECT row_number() OVER (ORDER BY service) AS service_id, service
FROM (SELECT DISTINCT unnest(string_split(nullif(regexp_replace(contracted_services, '[{}\\s]', '', 'g'), ''), ','))
          AS service
      FROM staging) AS tokens
"""

CUSTOMER_SETS = f"""
SELECT t.customer_id, list_sort(list_distinct(list(v.service_id))) AS ids
FROM (SELECT customer_id,
             unnest(string_split(nullif(regexp_replace(contracted_services, '[{{}}]|\\\\s+', '', 'g'), ''), ','))
                 AS service
      FROM staging) AS t
JOIN ({SERVICES}) AS v ON v.service = t.service
GROUP BY t.customer_id
"""

SERVICE_SETS = f"""
SELECT ids, row_number() OVER (ORDER BY ids) AS service_group_id
FROM (SELECT DISTINCT ids FROM ({CUSTOMER_SETS}) AS c) AS d
"""

SERVICE_GROUPS = f"""
SELECT g.service_group_id, v.service_id, v.service
FROM ({SERVICE_SETS}) AS g JOIN ({SERVICES}) AS v ON list_contains(g.ids, v.service_id)
"""

CUSTOMER_MAP = f"""
SELECT c.customer_id, g.service_group_id, array_to_string(c.ids, ',') AS service_ids_str
FROM ({CUSTOMER_SETS}) AS c JOIN ({SERVICE_SETS}) AS g ON g.ids = c.ids
"""

def _band(column: str, band_set: str, table: str = "c") -> str:
    """Label of the first band (by band_order) whose upper bound exceeds the value; the NULL bound takes the rest."""
    return (
        f"(SELECT b.label FROM score_bands AS b WHERE b.band_set = '{band_set}' "
        f"AND (b.upper_bound > {table}.{column} OR b.upper_bound IS NULL) ORDER BY b.band_order LIMIT 1)"
    )


GROUP_LABEL = f"""(SELECT string_agg(DISTINCT v.service, ', ' ORDER BY v.service)
    FROM ({SERVICE_SETS}) AS g JOIN ({SERVICES}) AS v ON list_contains(g.ids, v.service_id)
    WHERE g.service_group_id = m.service_group_id)"""

# Gold reports (without report_generated_at) over the tables above.
GOLD = {
    "arpu_by_plan_type": f"""
        SELECT plan_type, CAST(sum(monthly_bill_usd) AS DOUBLE) / count(monthly_bill_usd) AS arpu
        FROM ({CUSTOMERS}) AS c WHERE monthly_bill_usd IS NOT NULL GROUP BY plan_type""",
    "revenue_by_location": f"""
        SELECT l.country, l.city, sum(c.monthly_bill_usd) AS total_revenue
        FROM ({CUSTOMERS}) AS c JOIN ({LOCATIONS}) AS l ON l.location_id = c.location_id
        WHERE c.monthly_bill_usd IS NOT NULL GROUP BY l.country, l.city""",
    "customer_distribution_by_location": f"""
        SELECT l.country, l.city, count(*) AS customer_count
        FROM ({CUSTOMERS}) AS c JOIN ({LOCATIONS}) AS l ON l.location_id = c.location_id
        GROUP BY l.country, l.city""",
    "age_distribution_by_plan": f"""
        SELECT age, plan_type, count(*) AS customer_count FROM ({CUSTOMERS}) AS c GROUP BY age, plan_type""",
    "distribution_by_operator": f"""
        SELECT operator, count(*) AS customer_count FROM ({CUSTOMERS}) AS c GROUP BY operator""",
    "popular_device_brands": f"""
        SELECT d.device_brand, count(*) AS device_count
        FROM ({CUSTOMERS}) AS c JOIN ({DEVICES}) AS d ON d.device_id = c.device_id GROUP BY d.device_brand""",
    "device_brand_preference_by_plan_type": f"""
        SELECT d.device_brand, c.plan_type, count(*) AS device_count
        FROM ({CUSTOMERS}) AS c JOIN ({DEVICES}) AS d ON d.device_id = c.device_id GROUP BY d.device_brand, c.plan_type""",
    "new_customers_over_time": f"""
        SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*) AS new_customers
        FROM ({CUSTOMERS}) AS c WHERE registration_date IS NOT NULL GROUP BY 1""",
    "customer_status_distribution": f"""
        SELECT lower(status) AS status, count(*) AS count,
               CAST(round(100.0 * count(*) / (SELECT count(*) FROM staging), 2) AS DECIMAL(38, 2)) AS percentage
        FROM ({CUSTOMERS}) AS c GROUP BY lower(status)""",
    "popular_services": f"""
        SELECT v.service, count(DISTINCT m.customer_id) AS total_customers
        FROM ({CUSTOMER_MAP}) AS m JOIN ({SERVICE_SETS}) AS g ON g.service_group_id = m.service_group_id
        JOIN ({SERVICES}) AS v ON list_contains(g.ids, v.service_id)
        GROUP BY v.service""",
    "mean_median_revenue_comparison": f"""
        SELECT plan_type, operator,
               CAST(sum(monthly_bill_usd) AS DOUBLE) / count(monthly_bill_usd) AS mean_revenue,
               quantile_cont(CAST(monthly_bill_usd AS DOUBLE), 0.5) AS median_revenue,
               count(*) AS user_count
        FROM ({CUSTOMERS}) AS c GROUP BY plan_type, operator""",
    "highest_revenue_segment": f"""
        SELECT {_band('age', 'age_segment')} AS age_segment, count(*) AS customer_count,
               sum(monthly_bill_usd) AS total_revenue,
               CAST(sum(monthly_bill_usd) AS DOUBLE) / count(monthly_bill_usd) AS avg_revenue_per_user
        FROM ({CUSTOMERS}) AS c WHERE age IS NOT NULL AND monthly_bill_usd IS NOT NULL GROUP BY 1""",
    "age_distribution_by_country_operator": f"""
        SELECT c.age, l.country, c.operator, count(*) AS customer_count
        FROM ({CUSTOMERS}) AS c JOIN ({LOCATIONS}) AS l ON l.location_id = c.location_id
        GROUP BY c.age, l.country, c.operator""",
    "credit_score_segmentation": f"""
        SELECT {_band('credit_score', 'credit_segment')} AS credit_segment, count(*) AS customer_count
        FROM ({CUSTOMERS}) AS c GROUP BY 1""",
    "device_brand_preference_by_country_operator": f"""
        SELECT d.device_brand, l.country, c.operator, count(*) AS device_count
        FROM ({CUSTOMERS}) AS c JOIN ({DEVICES}) AS d ON d.device_id = c.device_id
        JOIN ({LOCATIONS}) AS l ON l.location_id = c.location_id
        GROUP BY d.device_brand, l.country, c.operator""",
    "customer_acquisition_by_operator": f"""
        SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, operator, count(*) AS new_customers
        FROM ({CUSTOMERS}) AS c WHERE registration_date IS NOT NULL GROUP BY 1, 2""",
    "popular_service_combinations": f"""
        SELECT m.service_group_id, {GROUP_LABEL} AS service_combination, count(DISTINCT m.customer_id) AS total_customers
        FROM ({CUSTOMER_MAP}) AS m GROUP BY m.service_group_id""",
    "highest_revenue_service_combination": f"""
        SELECT m.service_group_id, {GROUP_LABEL} AS service_combination, count(*) AS customer_count,
               CAST(round(sum(c.monthly_bill_usd), 2) AS DECIMAL(38, 2)) AS total_revenue,
               CAST(round(sum(c.monthly_bill_usd) / count(c.monthly_bill_usd), 2) AS DECIMAL(38, 2)) AS avg_revenue_per_user
        FROM ({CUSTOMER_MAP}) AS m JOIN ({CUSTOMERS}) AS c ON c.customer_id = m.customer_id
        WHERE c.monthly_bill_usd IS NOT NULL GROUP BY m.service_group_id""",
    "payment_issues_percentage": """
        SELECT t.n AS total_customers, i.n AS customers_with_issues,
               CASE WHEN t.n > 0 THEN 100.0 * CAST(i.n AS DOUBLE) / t.n END AS percentage_with_issues
        FROM (SELECT count(DISTINCT customer_id) AS n FROM staging) AS t,
             (SELECT count(DISTINCT customer_id) AS n FROM payments
              WHERE status IS NOT NULL AND lower(trim(status)) NOT IN ('paid', 'completed', 'success')) AS i""",
    "customers_with_pending_payments": """
        SELECT DISTINCT customer_id FROM payments WHERE lower(trim(status)) = 'pending'""",
    "credit_score_payments_correlation": f"""
        WITH rates AS (
            SELECT p.customer_id, s.credit_score AS credit_score,
                   (20000 * count(*) FILTER (WHERE p.status IS NOT NULL
                                             AND lower(p.status) NOT IN ('paid', 'completed', 'success'))
                    + count(*)) // (2 * count(*)) AS rate_cents
            FROM payments AS p JOIN staging AS s ON s.customer_id = p.customer_id
            WHERE s.credit_score IS NOT NULL
            GROUP BY p.customer_id, s.credit_score
        )
        SELECT {_band('credit_score', 'failure_segment', 'rates')} AS credit_segment,
               CAST(sum(rate_cents) AS DOUBLE) / 100 / count(*) AS avg_failure_rate, count(*) AS customer_count
        FROM rates GROUP BY 1""",
}


# Silver tables by name, for row counts of a refresh.
SILVER = {
    "silver_staging_mobile_customers": "SELECT * FROM staging",
    "silver_locations": LOCATIONS,
    "silver_devices": DEVICES,
    "silver_customers": CUSTOMERS,
    "silver_services": SERVICES,
    "silver_service_groups": SERVICE_GROUPS,
    "silver_map_customer_services": CUSTOMER_MAP,
    "silver_payment_history": "SELECT * FROM payments",
}
