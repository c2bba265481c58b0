"""SQL statements of jobs whose result plain SQL can state exactly.

Each file beside this module states one job's result over the input tables
(registered under their table names); the tests run it with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# job name -> SQL file that states its result
SQL_STATEMENT_FILES = {
    "check_customer_key_not_null": "records_without_customer_id.sql",
    "clean_null_keys": "records_with_customer_id.sql",
    "check_customer_key_unique": "repeated_customer_ids.sql",
    "check_watch_time_range": "video_watch_time_outside_range.sql",
    "duplicate_customer_versions": "customer_version_counts.sql",
    "dedup_latest_customer": "latest_record_per_customer.sql",
    "late_session_report": "late_sessions_per_day.sql",
    "clean_contact_fields": "contact_fields_normalized.sql",
    "clean_status": "status_normalized.sql",
    "clean_last_payment_date": "last_payment_date_parsed.sql",
    "clean_registration_date": "registration_date_parsed.sql",
    "clean_age": "age_in_range.sql",
    "engagement_session_dedup": "sessions_once.sql",
    "clean_names": "names_title_cased.sql",
    "clean_numeric_types": "numeric_fields_typed.sql",
    "engagement_by_network": "engagement_per_network.sql",
    "streaming_engagement_daily": "daily_engagement.sql",
    "streaming_session_dedup_append": "sessions_once.sql",
    "streaming_customer_latest_state": "latest_record_per_customer.sql",
    "customer_state_upsert": "latest_record_per_customer.sql",
    "incremental_bronze_append": "rows_per_load.sql",
    "quarantine_invalid_records": "quarantine_reasons.sql",
    "approx_heavy_viewers": "heavy_viewers.sql",
    "silver_engagement": "sessions_cleaned.sql",
    "viewer_retention_by_month": "viewers_returning.sql",
}


# job name -> (category field, raw column name, canonical column name)
FUZZY_JOBS = {
    "fuzzy_country": ("country", "country_raw", "country"),
    "fuzzy_city": ("city", "city_raw", "city"),
    "fuzzy_operator": ("operator", "operator_raw", "operator"),
    "fuzzy_plan_type": ("plan_type", "plan_raw", "plan_type"),
    "fuzzy_device_brand": ("device_brand", "brand_raw", "device_brand"),
}


def _canonical_values() -> str:
    return (_HERE / "category_canonical_values.sql").read_text()


def _fuzzy_sql(field: str, raw_name: str, out_name: str) -> str:
    """Each record's raw value of ``field`` with its canonical value."""
    return (
        f"WITH mapping AS ({_canonical_values()})\n"
        f"SELECT r.record_uuid, r.{field} AS {raw_name}, m.canonical AS {out_name}\n"
        f"FROM customer_records AS r\n"
        f"LEFT JOIN mapping AS m ON m.field = '{field}' AND m.raw_value = r.{field}"
    )


def _country_from_city_sql() -> str:
    """Cleaned city, and the country a known city decides (cleared by a missing city)."""
    return (
        f"WITH mapping AS ({_canonical_values()})\n"
        "SELECT r.record_uuid, mc.canonical AS city,\n"
        "       CASE WHEN k.country IS NOT NULL THEN k.country\n"
        "            WHEN mc.canonical IS NULL OR mc.canonical = '' THEN NULL\n"
        "            ELSE mk.canonical END AS country\n"
        "FROM customer_records AS r\n"
        "LEFT JOIN mapping AS mc ON mc.field = 'city' AND mc.raw_value = r.city\n"
        "LEFT JOIN mapping AS mk ON mk.field = 'country' AND mk.raw_value = r.country\n"
        "LEFT JOIN city_countries AS k ON k.city = mc.canonical"
    )


def payment_entries_sql() -> str:
    """Usable payment entries (customer_id, date, status, amount) of each customer's latest record."""
    return (_HERE.parent / "plans" / "payment_entries.sql").read_text()


def _payment_summary_sql() -> str:
    """Per customer: entries by outcome, exact total amount, first and last payment date."""
    return (
        f"WITH payments AS ({payment_entries_sql()})\n"
        "SELECT customer_id, count(*) AS n_payments,\n"
        "       count(*) FILTER (WHERE lower(trim(status)) IN ('paid', 'completed', 'success')) AS n_ok,\n"
        "       count(*) FILTER (WHERE lower(trim(status)) = 'pending') AS n_pending,\n"
        "       count(*) FILTER (WHERE status IS NULL) AS n_null_status,\n"
        "       CAST(sum(amount) AS DECIMAL(28, 6)) AS total_amount,\n"
        "       min(date) AS first_payment, max(date) AS last_payment\n"
        "FROM payments GROUP BY customer_id"
    )


def _monthly_payments_sql() -> str:
    """Entries and exact amount per payment month and outcome."""
    return (
        f"WITH payments AS ({payment_entries_sql()})\n"
        "SELECT CAST(date_trunc('month', date) AS DATE) AS month,\n"
        "       CASE WHEN status IS NULL THEN 'unknown'\n"
        "            WHEN lower(trim(status)) IN ('paid', 'completed', 'success') THEN 'ok'\n"
        "            ELSE 'issue' END AS outcome,\n"
        "       count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(28, 6)) AS total_amount\n"
        "FROM payments WHERE date IS NOT NULL GROUP BY 1, 2"
    )


def _issue_share_sql() -> str:
    """Customers, customers with a non-successful payment in their latest record, and their share."""
    return (
        f"WITH payments AS ({payment_entries_sql()})\n"
        "SELECT t.n AS total_customers, i.n AS customers_with_issues,\n"
        "       CASE WHEN t.n > 0 THEN 100.0 * CAST(i.n AS DOUBLE) / t.n END AS percentage_with_issues\n"
        "FROM (SELECT count(DISTINCT customer_id) AS n FROM customer_records) AS t,\n"
        "     (SELECT count(DISTINCT customer_id) AS n FROM payments\n"
        "      WHERE status IS NOT NULL AND lower(trim(status)) NOT IN ('paid', 'completed', 'success')) AS i"
    )


# The raw feed's columns and whether each is text, for the per-field profile.
PROFILED_COLUMNS = [
    ("customer_id", False), ("first_name", True), ("last_name", True), ("email", True), ("phone_number", True),
    ("age", True), ("country", True), ("city", True), ("operator", True), ("plan_type", True),
    ("monthly_data_gb", True), ("monthly_bill_usd", True), ("registration_date", True), ("status", True),
    ("device_brand", True), ("device_model", True), ("contracted_services", True), ("record_uuid", True),
    ("last_payment_date", True), ("credit_limit", True), ("data_usage_current_month", True), ("latitude", False),
    ("longitude", False), ("credit_score", False), ("payment_history", True), ("ingestion_timestamp", False),
]


def _profile_sql() -> str:
    """Rows, NULLs, blanks (text only) and exact distinct values of every raw field."""
    parts = []
    for column, is_text in PROFILED_COLUMNS:
        blank = f"count(*) FILTER (WHERE trim({column}) = '')" if is_text else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {column} IS NULL) AS n_null, "
            f"{blank} AS n_blank, count(DISTINCT {column}) AS n_distinct FROM customer_records"
        )
    return "\nUNION ALL\n".join(parts)


def _over_silver(body: str) -> str:
    """``body`` with ``staging`` and ``payments`` defined from the raw tables."""
    from cellflow.plans.report_queries import staging_sql

    return (
        f"WITH staging AS ({staging_sql(_canonical_values())}),\n"
        f"payments AS ({payment_entries_sql()})\n"
        f"{body}"
    )


def _silver_statements() -> dict[str, str]:
    """Statements of analyses over the silver tables (none has a run-time column)."""
    from cellflow.plans import report_queries as rq

    issue = "status IS NOT NULL AND lower(trim(status)) NOT IN ('paid', 'completed', 'success')"
    bodies = {
        "operator_share_by_country": f"""
            SELECT l.country, c.operator, count(*) AS customer_count,
                   CAST(round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY l.country), 2) AS DECIMAL(38, 2)) AS share_pct
            FROM ({rq.CUSTOMERS}) AS c JOIN ({rq.LOCATIONS}) AS l ON l.location_id = c.location_id
            GROUP BY l.country, c.operator""",
        "revenue_by_service": f"""
            SELECT v.service, count(DISTINCT m.customer_id) AS n_customers,
                   CAST(sum(c.monthly_bill_usd) AS DECIMAL(28, 6)) AS total_revenue
            FROM ({rq.CUSTOMER_MAP}) AS m
            JOIN ({rq.SERVICE_SETS}) AS g ON g.service_group_id = m.service_group_id
            JOIN ({rq.SERVICES}) AS v ON list_contains(g.ids, v.service_id)
            JOIN staging AS c ON c.customer_id = m.customer_id
            GROUP BY v.service""",
        "service_pair_cooccurrence": f"""
            SELECT a.service AS service_a, b.service AS service_b, count(DISTINCT m.customer_id) AS n_customers
            FROM ({rq.CUSTOMER_MAP}) AS m
            JOIN ({rq.SERVICE_SETS}) AS g ON g.service_group_id = m.service_group_id
            JOIN ({rq.SERVICES}) AS a ON list_contains(g.ids, a.service_id)
            JOIN ({rq.SERVICES}) AS b ON list_contains(g.ids, b.service_id) AND a.service_id < b.service_id
            GROUP BY a.service, b.service""",
        "cumulative_customer_growth": f"""
            SELECT month, new_customers,
                   CAST(sum(new_customers) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
                       AS cumulative_customers
            FROM ({rq.GOLD["new_customers_over_time"]}) AS monthly""",
        "customer_profile_wide": f"""
            SELECT c.customer_id, c.plan_type, c.operator, c.monthly_bill_usd, l.country, l.city, d.device_brand, d.device_model,
                   m.service_ids_str,
                   coalesce(p.n_payments, 0) AS n_payments, coalesce(p.n_issue_payments, 0) AS n_issue_payments,
                   coalesce(e.n_sessions, 0) AS n_sessions, e.total_watch_minutes
            FROM ({rq.CUSTOMERS}) AS c
            LEFT JOIN ({rq.LOCATIONS}) AS l ON l.location_id = c.location_id
            LEFT JOIN ({rq.DEVICES}) AS d ON d.device_id = c.device_id
            LEFT JOIN ({rq.CUSTOMER_MAP}) AS m ON m.customer_id = c.customer_id
            LEFT JOIN (SELECT customer_id, count(*) AS n_payments, count(*) FILTER (WHERE {issue}) AS n_issue_payments
                       FROM payments GROUP BY customer_id) AS p ON p.customer_id = c.customer_id
            LEFT JOIN (SELECT customer_id, count(*) AS n_sessions, sum(watch_time_minutes) AS total_watch_minutes
                       FROM (SELECT DISTINCT session_id, customer_id, watch_time_minutes FROM engagement_sessions) AS u
                       WHERE customer_id IS NOT NULL GROUP BY customer_id) AS e ON e.customer_id = c.customer_id""",
        "engagement_watch_time_by_plan": """
            SELECT c.plan_type, lower(trim(u.content_type)) AS content_type, count(*) AS n_sessions,
                   count(DISTINCT u.customer_id) AS n_customers, sum(u.watch_time_minutes) AS total_watch_minutes,
                   avg(u.watch_time_minutes) AS avg_watch_minutes
            FROM (SELECT DISTINCT session_id, customer_id, content_type, watch_time_minutes FROM engagement_sessions) AS u
            JOIN staging AS c ON c.customer_id = u.customer_id
            GROUP BY c.plan_type, lower(trim(u.content_type))""",
        "payment_history_rejects": """
            SELECT customer_id,
                   CASE WHEN NOT regexp_matches(payment_history, '^\\[.*\\]$', 's') THEN 'not_a_list' ELSE 'invalid_json' END AS reason,
                   payment_history
            FROM staging
            WHERE payment_history IS NOT NULL
              AND (NOT regexp_matches(payment_history, '^\\[.*\\]$', 's')
                   OR NOT json_valid(replace(payment_history, chr(39), '"')))""",
        "service_bundle_churn_rate": f"""
            SELECT m.service_group_id, {rq.GROUP_LABEL} AS service_combination, count(*) AS n_customers,
                   count(*) FILTER (WHERE lower(c.status) IN ('active', 'inactive', 'suspended')) AS n_with_status,
                   count(*) FILTER (WHERE lower(c.status) IN ('inactive', 'suspended')) AS n_churned,
                   CASE WHEN count(*) FILTER (WHERE lower(c.status) IN ('active', 'inactive', 'suspended')) > 0
                        THEN CAST(count(*) FILTER (WHERE lower(c.status) IN ('inactive', 'suspended')) AS DOUBLE)
                             / count(*) FILTER (WHERE lower(c.status) IN ('active', 'inactive', 'suspended')) END AS churn_rate
            FROM ({rq.CUSTOMER_MAP}) AS m JOIN staging AS c ON c.customer_id = m.customer_id
            GROUP BY m.service_group_id""",
        "churn_by_registration_cohort": f"""
            SELECT CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month, count(*) AS n_customers,
                   count(*) FILTER (WHERE lower(status) IN ('active', 'inactive', 'suspended')) AS n_with_status,
                   count(*) FILTER (WHERE lower(status) IN ('inactive', 'suspended')) AS n_churned,
                   CASE WHEN count(*) FILTER (WHERE lower(status) IN ('active', 'inactive', 'suspended')) > 0
                        THEN CAST(count(*) FILTER (WHERE lower(status) IN ('inactive', 'suspended')) AS DOUBLE)
                             / count(*) FILTER (WHERE lower(status) IN ('active', 'inactive', 'suspended')) END AS churn_rate
            FROM ({rq.CUSTOMERS}) AS c WHERE registration_date IS NOT NULL GROUP BY 1""",
        "arpu_by_city_and_plan": f"""
            SELECT l.country, l.city, c.plan_type, count(*) AS n_customers,
                   CAST(sum(c.monthly_bill_usd) AS DOUBLE) / count(c.monthly_bill_usd) AS arpu
            FROM ({rq.CUSTOMERS}) AS c JOIN ({rq.LOCATIONS}) AS l ON l.location_id = c.location_id
            WHERE c.monthly_bill_usd IS NOT NULL GROUP BY l.country, l.city, c.plan_type""",
        "device_model_popularity_by_plan": f"""
            SELECT c.plan_type, d.device_brand, d.device_model, count(*) AS n_customers,
                   CAST(round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY c.plan_type), 2) AS DECIMAL(38, 2)) AS share_pct
            FROM ({rq.CUSTOMERS}) AS c JOIN ({rq.DEVICES}) AS d ON d.device_id = c.device_id
            GROUP BY c.plan_type, d.device_brand, d.device_model""",
        "silver_key_checks": f"""
            SELECT table_name, column_name, test, failures FROM (
                SELECT 'silver_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS test,
                       count(*) FILTER (WHERE customer_id IS NULL) AS failures FROM ({rq.CUSTOMERS}) AS t
                UNION ALL SELECT 'silver_customers', 'customer_id', 'unique',
                       (SELECT count(*) FROM (SELECT customer_id FROM ({rq.CUSTOMERS}) AS t WHERE customer_id IS NOT NULL
                                              GROUP BY customer_id HAVING count(*) > 1) AS d)
                UNION ALL SELECT 'silver_devices', 'device_id', 'not_null', count(*) FILTER (WHERE device_id IS NULL) FROM ({rq.DEVICES}) AS t
                UNION ALL SELECT 'silver_devices', 'device_id', 'unique',
                       (SELECT count(*) FROM (SELECT device_id FROM ({rq.DEVICES}) AS t WHERE device_id IS NOT NULL
                                              GROUP BY device_id HAVING count(*) > 1) AS d)
                UNION ALL SELECT 'silver_locations', 'location_id', 'not_null', count(*) FILTER (WHERE location_id IS NULL) FROM ({rq.LOCATIONS}) AS t
                UNION ALL SELECT 'silver_locations', 'location_id', 'unique',
                       (SELECT count(*) FROM (SELECT location_id FROM ({rq.LOCATIONS}) AS t WHERE location_id IS NOT NULL
                                              GROUP BY location_id HAVING count(*) > 1) AS d)
                UNION ALL SELECT 'silver_services', 'service_id', 'not_null', count(*) FILTER (WHERE service_id IS NULL) FROM ({rq.SERVICES}) AS t
                UNION ALL SELECT 'silver_services', 'service_id', 'unique',
                       (SELECT count(*) FROM (SELECT service_id FROM ({rq.SERVICES}) AS t WHERE service_id IS NOT NULL
                                              GROUP BY service_id HAVING count(*) > 1) AS d)
            ) AS checks""",
    }
    return {name: _over_silver(body) for name, body in bodies.items()}


def credit_failure_correlation_sql() -> str:
    """Pearson correlation of credit score and rounded failure rate (equal to the job up to float rounding)."""
    return _over_silver(
        """, rates AS (
    SELECT p.customer_id, s.credit_score,
           CAST((20000 * count(*) FILTER (WHERE p.status IS NOT NULL
                                         AND lower(p.status) NOT IN ('paid', 'completed', 'success'))
                 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS rate
    FROM payments AS p JOIN staging AS s ON s.customer_id = p.customer_id
    WHERE s.credit_score IS NOT NULL
    GROUP BY p.customer_id, s.credit_score
)
SELECT count(*) AS n_customers,
       CASE WHEN count(*) >= 2 AND var_pop(credit_score) > 0 AND var_pop(rate) > 0 THEN corr(credit_score, rate) END AS pearson_r
FROM rates"""
    )


def _payment_recovery_sql() -> str:
    """Failed or declined dated payments per customer, how many a later success follows, and days to it."""
    return (
        f"WITH payments AS ({payment_entries_sql()}),\n"
        "dated AS (\n"
        "    SELECT customer_id, date,\n"
        "           lower(trim(status)) IN ('failed', 'declined') AS failed,\n"
        "           lower(trim(status)) IN ('paid', 'completed', 'success') AS ok\n"
        "    FROM payments WHERE date IS NOT NULL\n"
        "),\n"
        "failures AS (\n"
        "    SELECT d.customer_id, d.date,\n"
        "           (SELECT min(o.date) FROM dated AS o WHERE o.customer_id = d.customer_id AND o.ok AND o.date > d.date) AS next_ok\n"
        "    FROM dated AS d WHERE d.failed\n"
        ")\n"
        "SELECT customer_id, count(*) AS n_failures, count(next_ok) AS n_recovered,\n"
        "       avg(date_diff('day', date, next_ok)) AS avg_days_to_recover,\n"
        "       CAST(max(date_diff('day', date, next_ok)) AS INTEGER) AS max_days_to_recover\n"
        "FROM failures GROUP BY customer_id"
    )


def refresh_counts_sql(layers: tuple[str, ...], with_layer: bool) -> str:
    """Row counts of every table a refresh writes, in the refresh's order."""
    from cellflow.plans import report_queries as rq
    from cellflow.plans.gold import GOLD_REPORTS

    tables = []
    if "bronze" in layers:
        tables.append(("bronze", "bronze_mobile_customers", "SELECT * FROM customer_records"))
    if "silver" in layers:
        tables += [("silver", name, sql) for name, sql in rq.SILVER.items()]
    if "gold" in layers:
        tables += [("gold", name, rq.GOLD[name]) for name in GOLD_REPORTS]
    parts = []
    for layer, name, sql in tables:
        head = f"'{layer}' AS layer, " if with_layer else ""
        parts.append(f"SELECT {head}'{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql}) AS t")
    return _over_silver("\nUNION ALL\n".join(parts))


def sql_statements() -> dict[str, str]:
    out = {name: (_HERE / file).read_text() for name, file in SQL_STATEMENT_FILES.items()}
    out["category_mapping_audit"] = _canonical_values()
    for name, (field, raw_name, out_name) in FUZZY_JOBS.items():
        out[name] = _fuzzy_sql(field, raw_name, out_name)
    out["clean_country_from_city"] = _country_from_city_sql()
    out["customer_payment_summary"] = _payment_summary_sql()
    out["monthly_payment_totals"] = _monthly_payments_sql()
    out.update(_silver_statements())
    out["streaming_payment_issue_monitor"] = _issue_share_sql()
    out["data_quality_profile"] = _profile_sql()
    out["medallion_refresh"] = refresh_counts_sql(("bronze", "silver", "gold"), with_layer=True)
    out["silver_refresh"] = refresh_counts_sql(("silver",), with_layer=False)
    out["payment_recovery_after_failure"] = _payment_recovery_sql()
    return out
