"""Silver tables: dimensions with dense surrogate keys, the customer fact,
service bridges and exploded payments, all derived from staging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.payments import entry_struct, history_elements
from cellflow.operators.keys import dense_ids

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone_number", "age", "location_id",
    "device_id", "registration_date", "status", "credit_score", "operator", "monthly_data_gb",
    "monthly_bill_usd", "last_payment_date", "credit_limit", "data_usage_current_month",
    "plan_type", "ingestion_timestamp", "processed_at",
]


def _stamp(df: DataFrame, run_ts: datetime) -> DataFrame:
    return df.withColumn("processed_at", F.lit(run_ts))


def locations(staging: DataFrame, run_ts: datetime) -> DataFrame:
    """Distinct (city, country) pairs with both present, numbered by country, then city."""
    pairs = staging.select("city", "country").where(F.col("city").isNotNull() & F.col("country").isNotNull()).distinct()
    return _stamp(dense_ids(pairs, ["country", "city"], "location_id"), run_ts).select(
        "city", "country", "location_id", "processed_at"
    )


def devices(staging: DataFrame, run_ts: datetime) -> DataFrame:
    """Distinct (brand, model) pairs with both present, numbered by brand, then model."""
    pairs = (
        staging.select("device_brand", "device_model")
        .where(F.col("device_brand").isNotNull() & F.col("device_model").isNotNull())
        .distinct()
    )
    return _stamp(dense_ids(pairs, ["device_brand", "device_model"], "device_id"), run_ts).select(
        "device_brand", "device_model", "device_id", "processed_at"
    )


def customers(staging: DataFrame, locations_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Staging customers with location and device surrogate keys in place of natural keys.

    Both dimensions are distinct vocabularies, far smaller than the customer
    table; adaptive execution broadcasts them when their runtime size allows.
    """
    loc = locations_df.select("city", "country", "location_id")
    dev = devices_df.select("device_brand", "device_model", "device_id")
    joined = staging.join(loc, ["city", "country"], "left").join(dev, ["device_brand", "device_model"], "left")
    return joined.select(*CUSTOMER_COLUMNS)


def _service_tokens_all_space_removed(services_text) -> F.Column:
    cleaned = F.regexp_replace(services_text, r"[{}\s]", "")
    return F.split(F.nullif(cleaned, F.lit("")), ",")


def services(staging: DataFrame, run_ts: datetime) -> DataFrame:
    """Every distinct service token, numbered by name in code-point order."""
    tokens = staging.select(F.explode(_service_tokens_all_space_removed(F.col("contracted_services"))).alias("service")).distinct()
    return _stamp(dense_ids(tokens, ["service"], "service_id"), run_ts).select("service_id", "service", "processed_at")


def customer_service_sets(staging: DataFrame, services_df: DataFrame, strip_whitespace: bool = False) -> DataFrame:
    """Per customer, the sorted distinct ids of the services named in their list.

    By default tokens strip only braces and a backslash followed by s's, so a
    token that keeps a space (' voice' from '{sms, voice}') matches no service;
    ``strip_whitespace=True`` removes all white space first, as the service
    dimension does. Customers with no matching token have no row.
    """
    pattern = r"[{}\s]" if strip_whitespace else r"[{}]|\\s+"
    cleaned = F.regexp_replace(F.col("contracted_services"), pattern, "")
    tokens = staging.select(
        "customer_id", F.explode(F.split(F.nullif(cleaned, F.lit("")), ",")).alias("service")
    )
    matched = tokens.join(services_df.select("service", "service_id"), "service")
    sets = matched.groupBy("customer_id").agg(F.sort_array(F.collect_set("service_id")).alias("service_ids"))
    return sets.withColumn("service_ids_str", F.array_join(F.col("service_ids").cast("array<string>"), ","))


def service_sets(customer_sets: DataFrame) -> DataFrame:
    """Distinct service-id sets numbered in element-wise array order ([1] < [1,2] < [1,3] < [2])."""
    distinct_sets = customer_sets.select("service_ids", "service_ids_str").distinct()
    return dense_ids(distinct_sets, ["service_ids"], "service_group_id")


def service_groups(sets: DataFrame, services_df: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per set and member service."""
    members = sets.select("service_group_id", F.explode("service_ids").alias("service_id"))
    named = members.join(services_df.select("service_id", "service"), "service_id")
    return _stamp(named, run_ts).select("service_group_id", "service_id", "service", "processed_at")


def customer_service_map(customer_sets: DataFrame, sets: DataFrame, run_ts: datetime) -> DataFrame:
    """Each customer with a non-empty set, mapped to the group of exactly that set."""
    mapped = customer_sets.join(sets.select("service_ids_str", "service_group_id"), "service_ids_str")
    return _stamp(mapped, run_ts).select("customer_id", "service_group_id", "service_ids_str", "processed_at")


def payment_history(staging: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per usable payment entry of each customer's history text."""
    elements = staging.select("customer_id", F.explode(history_elements(F.col("payment_history"))).alias("e"))
    entries = elements.select("customer_id", entry_struct(F.col("e")).alias("p")).where(F.col("p.keep"))
    return _stamp(
        entries.select("customer_id", "p.date", "p.status", "p.amount"), run_ts
    ).select("customer_id", "date", "status", "amount", "processed_at")
