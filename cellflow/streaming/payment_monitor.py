"""Share of customers with payment issues, kept current from the feed read as a stream.

A streaming aggregation keeps each customer's winning record: latest load time, then
smallest record id, then the remaining fields as the staging table orders them. It is
partial per task before the shuffle, so an account that is re-sent in every load adds one
row per task. Each batch writes the issue flag of the customers it touched; a customer's
last flag counts, so an old record's payments stop counting when it is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.functions.payments import entry_struct, history_elements, is_issue_status
from cellflow.operators.dedup import latest_first
from cellflow.sources.tables import FEED_SCHEMA
from cellflow.streaming.sinks import BATCH_COL, batch_writer, file_stream, read_batches, run_until_caught_up

FLAG_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("has_issue", T.BooleanType())])

# Columns after the load time and record id that break remaining ties, in the
# same order (NULL first) as the batch staging table uses.
TIE_COLUMNS = [f.name for f in FEED_SCHEMA.fields if f.name not in ("customer_id", "record_uuid", "ingestion_timestamp")]


def record_issue_flag(history: F.Column) -> F.Column:
    """True when a usable payment entry's status is a non-success."""
    entries = F.filter(F.transform(history_elements(history), entry_struct), lambda p: p["keep"])
    return F.coalesce(F.exists(entries, lambda p: is_issue_status(p["status"])), F.lit(False))


def issue_flags(feed_stream: DataFrame) -> DataFrame:
    """Streaming (customer_id, has_issue) of each customer's current winning record."""
    order = F.struct(
        latest_first(F.col("ingestion_timestamp")).alias("_k1"),
        F.col("record_uuid").isNull().alias("_k2"),
        "record_uuid",
        *TIE_COLUMNS,
    )
    winners = feed_stream.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(order).alias("w"))
    return winners.select("customer_id", record_issue_flag(F.col("w.payment_history")).alias("has_issue"))


def run(
    spark: SparkSession, feed_folder: str, out_root: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = issue_flags(file_stream(spark, feed_folder, FEED_SCHEMA, files_per_batch))
    run_until_caught_up(stream, f"{out_root}/checkpoint", batch_writer({f"{out_root}/flags": lambda b: b}))
    return monitor_table(spark, out_root)


def monitor_table(spark: SparkSession, out_root: str) -> DataFrame:
    flags = read_batches(spark, f"{out_root}/flags", FLAG_SCHEMA, with_batch=True)
    current = flags.groupBy("customer_id").agg(F.max_by("has_issue", BATCH_COL).alias("has_issue"))
    totals = current.agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("has_issue")).alias("customers_with_issues")
    )
    return totals.select(
        "total_customers",
        "customers_with_issues",
        F.when(F.col("total_customers") > 0, F.lit(100.0) * F.col("customers_with_issues") / F.col("total_customers")).alias(
            "percentage_with_issues"
        ),
    )
