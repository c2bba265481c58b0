"""Feed and silver quality jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.dates import registration_date
from cellflow.functions.numbers import age_in_range, to_money
from cellflow.functions.payments import history_problem
from cellflow.operators.checks import check_reference, key_check_failures, key_check_report, profile_columns
from cellflow.plans.lake import Lakehouse, run_concurrently
from cellflow.sources.store import write_table
from cellflow.sources.tables import read_feed, read_sessions

QUARANTINE_REASONS = ("bad_age", "bad_bill", "bad_payment_history", "bad_registration_date", "null_customer_id")


def duplicate_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers sent more than once: rows, distinct versions and load span.

    Two-level aggregation: rows are first combined per (customer, record id),
    spreading a heavily re-sent customer over many tasks, then per customer.
    """
    feed = read_feed(spark, source_dir).where(F.col("customer_id").isNotNull())
    per_version = feed.groupBy("customer_id", "record_uuid").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingestion_timestamp").alias("lo"),
        F.max("ingestion_timestamp").alias("hi"),
    )
    per_customer = per_version.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("record_uuid").alias("n_versions"),
        F.min("lo").alias("first_loaded"),
        F.max("hi").alias("last_loaded"),
    )
    return per_customer.where(F.col("n_rows") > 1)


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every raw field."""
    return profile_columns(read_feed(spark, source_dir))


def quarantine_reasons(feed: DataFrame) -> DataFrame:
    """The feed with ``reasons``: the sorted distinct rules each record breaks."""
    checks = [
        F.when(F.col("customer_id").isNull(), F.lit("null_customer_id")),
        F.when(F.col("age").isNotNull() & age_in_range(F.col("age")).isNull(), F.lit("bad_age")),
        F.when(
            F.col("registration_date").isNotNull() & registration_date(F.col("registration_date")).isNull(),
            F.lit("bad_registration_date"),
        ),
        F.when(F.col("monthly_bill_usd").isNotNull() & to_money(F.col("monthly_bill_usd")).isNull(), F.lit("bad_bill")),
        F.when(history_problem(F.col("payment_history")).isNotNull(), F.lit("bad_payment_history")),
    ]
    return feed.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def quarantine_invalid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the feed into clean and quarantined records; return the quarantine.

    Both are partitions of one table, written in one pass over the feed.
    """
    lake = Lakehouse.shared(spark, source_dir)
    path = lake.path("quality", "screened_records")
    screened = quarantine_reasons(read_feed(spark, source_dir))
    write_table(screened.withColumn("outcome", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined")), path, partition_by=["outcome"])
    quarantined = spark.read.schema(screened.schema.add("outcome", "string")).parquet(path).where(F.col("outcome") == "quarantined")
    return quarantined.select("record_uuid", "customer_id", "ingestion_timestamp", "reasons")


def payment_history_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging customers whose payment history text cannot be read at all."""
    lake = Lakehouse.shared(spark, source_dir)
    staging = lake.silver().staging
    rejects = staging.where(F.col("payment_history").isNotNull()).select(
        "customer_id", history_problem(F.col("payment_history")).alias("reason"), "payment_history"
    ).where(F.col("reason").isNotNull())
    return lake.store_result(rejects, "quality", "payment_history_rejects")


def silver_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and unique tests on the four silver keys, one row per test.

    Each test's failing rows are stored as the table ``<table>_<column>_<test>`` of the quality layer.
    """
    lake = Lakehouse.shared(spark, source_dir)
    s = lake.silver()
    failures = key_check_failures(
        {
            "silver_customers": (s.customers, "customer_id"),
            "silver_devices": (s.devices, "device_id"),
            "silver_locations": (s.locations, "location_id"),
            "silver_services": (s.services, "service_id"),
        }
    )
    return key_check_report(
        run_concurrently({test: (lambda t=test, rows=rows: lake.store_result(rows, "quality", "_".join(t))) for test, rows in failures.items()})
    )


def foreign_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the key values that point to no row of the table they refer to, with the rows that hold them."""
    lake = Lakehouse.shared(spark, source_dir)
    s = lake.silver()
    references = [
        ("silver_customers", s.customers, "location_id", s.locations),
        ("silver_customers", s.customers, "device_id", s.devices),
        ("silver_service_groups", s.service_groups, "service_id", s.services),
        ("silver_map_customer_services", s.customer_map, "service_group_id", s.service_groups),
        ("silver_map_customer_services", s.customer_map, "customer_id", s.customers),
        ("silver_payment_history", s.payments, "customer_id", s.customers),
        ("engagement_sessions", read_sessions(spark, source_dir), "customer_id", s.customers),
    ]
    failures = [
        check_reference(df, column, referenced).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for name, df, column, referenced in references
    ]
    return lake.store_result(reduce(DataFrame.unionByName, failures), "quality", "foreign_key_failures")
