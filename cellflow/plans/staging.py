"""The staging table: every raw field cleaned, one latest record per customer.

Plan shape: the feed is reduced to one row per customer first (map-side
combined, see ``keep_latest``), so the cleaning expressions and the category
lookups run once per customer rather than once per received record. The
category vocabulary is computed from the whole feed in a single pass and
joined back; it is small, so adaptive execution broadcasts it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.operators.categories import CATEGORY_FIELDS, category_vocabulary, map_category
from cellflow.operators.cleaning import (
    clean_age,
    clean_contact_fields,
    clean_last_payment_date,
    clean_names,
    clean_numeric_types,
    clean_registration_date,
    clean_status,
    country_from_city,
)
from cellflow.operators.dedup import keep_latest
from cellflow.sources.tables import FEED_COLUMNS

STAGING_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone_number", "age", "country", "city",
    "operator", "plan_type", "monthly_data_gb", "monthly_bill_usd", "registration_date", "status",
    "device_brand", "device_model", "contracted_services", "record_uuid", "last_payment_date",
    "credit_limit", "data_usage_current_month", "latitude", "longitude", "credit_score",
    "ingestion_timestamp", "payment_history", "processed_at",
]


def clean_record_fields(
    df: DataFrame,
    category_map: DataFrame,
    status_synonyms: DataFrame,
    city_countries: DataFrame,
) -> DataFrame:
    """Apply every field cleaning to feed-shaped rows (no dedup, no row filter)."""
    for field in CATEGORY_FIELDS:
        df = map_category(df, field, category_map.where(F.col("field") == field))
    df = country_from_city(df, city_countries)
    df = clean_names(df)
    df = clean_contact_fields(df)
    df = clean_age(df)
    df = clean_numeric_types(df)
    df = clean_registration_date(df)
    df = clean_status(df, status_synonyms)
    df = clean_last_payment_date(df)
    return df


def build_staging(
    feed: DataFrame,
    category_rules: DataFrame,
    status_synonyms: DataFrame,
    city_countries: DataFrame,
    run_ts: datetime,
    category_map: DataFrame | None = None,
) -> DataFrame:
    """Clean the feed and keep one latest record per non-NULL customer_id."""
    latest = keep_latest(feed.select(*FEED_COLUMNS))
    if category_map is None:
        category_map = category_vocabulary(feed, category_rules)
    cleaned = clean_record_fields(latest, category_map, status_synonyms, city_countries)
    return cleaned.withColumn("processed_at", F.lit(run_ts)).select(*STAGING_COLUMNS)
