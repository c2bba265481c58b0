"""Per-record cleaning jobs over the raw customer feed: each returns one row
per received record (or per violation) so that a cleaning rule can be
reviewed on every value it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.dates import leading_ymd_date, registration_date
from cellflow.functions.numbers import age_in_range
from cellflow.operators import cleaning
from cellflow.operators.categories import category_vocabulary, compile_rules, map_category, vocabulary
from cellflow.operators.checks import check_not_null, check_range, check_unique
from cellflow.operators.dedup import keep_latest
from cellflow.session import new_run_folder
from cellflow.sources.store import write_and_read
from cellflow.sources.tables import RuleTables, read_feed, read_sessions


def clean_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop records without a customer number (the staging layer's only row filter)."""
    feed = read_feed(spark, source_dir)
    return cleaning.drop_null_keys(feed).select("customer_id", "record_uuid", "ingestion_timestamp")


def clean_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trim and title-case first and last names."""
    return cleaning.clean_names(read_feed(spark, source_dir)).select("record_uuid", "first_name", "last_name")


def clean_contact_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-case and trim email, device model and service list; trim the phone."""
    return cleaning.clean_contact_fields(read_feed(spark, source_dir)).select(
        "record_uuid", "email", "phone_number", "device_model", "contracted_services"
    )


def clean_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer ages in 18..110, NULL otherwise."""
    feed = read_feed(spark, source_dir)
    return feed.select("record_uuid", F.col("age").alias("age_raw"), age_in_range(F.col("age")).alias("age"))


def clean_numeric_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed money, volume, coordinate and credit-score columns."""
    return cleaning.clean_numeric_types(read_feed(spark, source_dir)).select(
        "record_uuid", *cleaning.MONEY_COLUMNS, "latitude", "longitude", "credit_score"
    )


def clean_registration_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration dates parsed by the shape of their text."""
    feed = read_feed(spark, source_dir)
    return feed.select(
        "record_uuid", F.col("registration_date").alias("registration_raw"),
        registration_date(F.col("registration_date")).alias("registration_date"),
    )


def clean_last_payment_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last payment dates from leading year-month-day text."""
    feed = read_feed(spark, source_dir)
    return feed.select(
        "record_uuid", F.col("last_payment_date").alias("last_payment_raw"),
        leading_ymd_date(F.col("last_payment_date")).alias("last_payment_date"),
    )


def clean_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account statuses mapped to active, inactive or suspended."""
    feed = read_feed(spark, source_dir).select("record_uuid", F.col("status").alias("status_raw"))
    refs = RuleTables(spark, source_dir)
    return cleaning.clean_status(feed, refs.status_synonyms, column="status_raw", out_col="status")


def _fuzzy(spark: SparkSession, source_dir: str, field: str, raw_name: str) -> DataFrame:
    feed = read_feed(spark, source_dir).select("record_uuid", F.col(field).alias(raw_name))
    refs = RuleTables(spark, source_dir)
    compiled = compile_rules(refs.category_rules)
    # Stored first, so that the join sees how small the mapping is and leaves the feed where it is.
    mapping = write_and_read(vocabulary(feed.withColumnRenamed(raw_name, field), field, compiled), new_run_folder(spark, "categories"))
    return map_category(feed, raw_name, mapping, out_col=field).select("record_uuid", raw_name, field)


def fuzzy_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries matched to canonical names by sound code."""
    return _fuzzy(spark, source_dir, "country", "country_raw")


def fuzzy_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities matched to canonical names by sound code."""
    return _fuzzy(spark, source_dir, "city", "city_raw")


def fuzzy_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers matched to canonical names by sound code."""
    return _fuzzy(spark, source_dir, "operator", "operator_raw")


def fuzzy_plan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plans matched to prepago, pospago or control by sound code."""
    return _fuzzy(spark, source_dir, "plan_type", "plan_raw")


def fuzzy_device_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device brands matched to canonical names by sound code."""
    return _fuzzy(spark, source_dir, "device_brand", "brand_raw")


def clean_country_from_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country decided by a known city, cleared by a missing city."""
    feed = read_feed(spark, source_dir).select("record_uuid", "city", "country")
    refs = RuleTables(spark, source_dir)
    cmap = category_vocabulary(feed, refs.category_rules, fields=("country", "city"))
    cmap = write_and_read(cmap, new_run_folder(spark, "categories"))
    df = map_category(feed, "city", cmap.where(F.col("field") == "city"))
    df = map_category(df, "country", cmap.where(F.col("field") == "country"))
    return cleaning.country_from_city(df, refs.city_countries).select("record_uuid", "city", "country")


def dedup_latest_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per customer: latest load, then smallest record id."""
    feed = read_feed(spark, source_dir).select("customer_id", "record_uuid", "ingestion_timestamp")
    return keep_latest(feed, columns=["record_uuid", "ingestion_timestamp"])


def category_mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw category value with its canonical value and frequency."""
    refs = RuleTables(spark, source_dir)
    return category_vocabulary(read_feed(spark, source_dir), refs.category_rules)


def check_customer_key_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records without a customer number."""
    return check_not_null(read_feed(spark, source_dir), "customer_id").select("record_uuid", "ingestion_timestamp")


def check_customer_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers occurring in more than one raw record."""
    return check_unique(read_feed(spark, source_dir).select("customer_id"), "customer_id")


def check_watch_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Video sessions whose watch time lies outside 0..240 minutes."""
    sessions = read_sessions(spark, source_dir)
    return check_range(sessions, "watch_time_minutes", 0, 240, where=F.col("content_type") == "video").select(
        "session_id", "customer_id", "content_type", "watch_time_minutes"
    )
