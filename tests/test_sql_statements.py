"""Jobs compared with their SQL statements run by DuckDB over the same tables."""

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from cellflow.jobs import cleaning, engagement, ingest, insights, quality, streams
from cellflow.jobs.sql_statements import sql_statements

JOBS = {
    "check_customer_key_not_null": cleaning.check_customer_key_not_null,
    "clean_null_keys": cleaning.clean_null_keys,
    "check_customer_key_unique": cleaning.check_customer_key_unique,
    "check_watch_time_range": cleaning.check_watch_time_range,
    "duplicate_customer_versions": quality.duplicate_customer_versions,
    "dedup_latest_customer": cleaning.dedup_latest_customer,
    "late_session_report": engagement.late_session_report,
    "clean_contact_fields": cleaning.clean_contact_fields,
    "clean_status": cleaning.clean_status,
    "clean_last_payment_date": cleaning.clean_last_payment_date,
    "clean_registration_date": cleaning.clean_registration_date,
    "clean_age": cleaning.clean_age,
    "engagement_session_dedup": engagement.engagement_session_dedup,
    "category_mapping_audit": cleaning.category_mapping_audit,
    "fuzzy_country": cleaning.fuzzy_country,
    "fuzzy_city": cleaning.fuzzy_city,
    "fuzzy_operator": cleaning.fuzzy_operator,
    "fuzzy_plan_type": cleaning.fuzzy_plan_type,
    "fuzzy_device_brand": cleaning.fuzzy_device_brand,
    "clean_country_from_city": cleaning.clean_country_from_city,
    "clean_names": cleaning.clean_names,
    "clean_numeric_types": cleaning.clean_numeric_types,
    "engagement_by_network": engagement.engagement_by_network,
    "silver_engagement": engagement.silver_engagement,
    "viewer_retention_by_month": engagement.viewer_retention_by_month,
    "customer_payment_summary": insights.customer_payment_summary,
    "monthly_payment_totals": insights.monthly_payment_totals,
    "operator_share_by_country": insights.operator_share_by_country,
    "revenue_by_service": insights.revenue_by_service,
    "service_pair_cooccurrence": insights.service_pair_cooccurrence,
    "cumulative_customer_growth": insights.cumulative_customer_growth,
    "customer_profile_wide": insights.customer_profile_wide,
    "engagement_watch_time_by_plan": engagement.engagement_watch_time_by_plan,
    "payment_history_rejects": quality.payment_history_rejects,
    "service_bundle_churn_rate": insights.service_bundle_churn_rate,
    "silver_key_checks": quality.silver_key_checks,
    "streaming_engagement_daily": streams.streaming_engagement_daily,
    "streaming_session_dedup_append": streams.streaming_session_dedup_append,
    "streaming_customer_latest_state": streams.streaming_customer_latest_state,
    "streaming_payment_issue_monitor": streams.streaming_payment_issue_monitor,
    "customer_state_upsert": ingest.customer_state_upsert,
    "incremental_bronze_append": ingest.incremental_bronze_append,
    "quarantine_invalid_records": quality.quarantine_invalid_records,
    "data_quality_profile": quality.data_quality_profile,
    "medallion_refresh": ingest.medallion_refresh,
    "silver_refresh": ingest.silver_refresh,
    "payment_recovery_after_failure": insights.payment_recovery_after_failure,
    "approx_heavy_viewers": engagement.approx_heavy_viewers,
    "churn_by_registration_cohort": insights.churn_by_registration_cohort,
    "arpu_by_city_and_plan": insights.arpu_by_city_and_plan,
    "device_model_popularity_by_plan": insights.device_model_popularity_by_plan,
}
TABLES = ["customer_records", "engagement_sessions", "status_synonyms", "category_rules", "city_countries", "score_bands"]


def _norm(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _assert_same_rows(got, want):
    """Equal multisets of rows; doubles may differ by rounding, as sums depend on their order."""
    key = lambda row: repr([float(f"{v:.6g}") if isinstance(v, float) else v for v in row])
    got, want = (sorted((tuple(_norm(v) for v in row) for row in rows), key=key) for rows in (got, want))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b)), (a, b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_statements(spark, data_root, folder, name):
    src = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    want = con.execute(sql_statements()[name]).fetchall()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = [tuple(r) for r in JOBS[name](spark, src).collect()]
    _assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pearson_matches_sql_within_float_rounding(spark, data_root, folder):
    from cellflow.jobs.sql_statements import credit_failure_correlation_sql

    src = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    (want_n, want_r), = con.execute(credit_failure_correlation_sql()).fetchall()
    got = insights.credit_score_failure_pearson(spark, src).first()
    assert got.n_customers == want_n
    assert (got.pearson_r is None) == (want_r is None)
    if want_r is not None:
        assert abs(got.pearson_r - want_r) < 1e-9
