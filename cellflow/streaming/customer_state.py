"""Each customer's latest raw record, maintained from the feed read as a stream.

A streaming aggregation keeps, per customer, the minimum of a struct that
orders records by latest load time, then smallest record id (NULL last), so a
record arriving after a newer one cannot win. The aggregate is partial per
micro-batch partition before it reaches the state store, so a heavily re-sent
account adds one row per task to the shuffle. Each batch's changed winners are
written to the change log; the current table is the winner per customer over
the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.operators.dedup import keep_latest, latest_first
from cellflow.sources.tables import FEED_SCHEMA
from cellflow.streaming.sinks import batch_writer, file_stream, read_batches, run_until_caught_up

STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("record_uuid", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    ]
)


def latest_per_customer(feed_stream: DataFrame) -> DataFrame:
    """Streaming (customer_id, record_uuid, ingestion_timestamp) of each customer's current winner."""
    order = F.struct(
        latest_first(F.col("ingestion_timestamp")).alias("_k1"),
        F.col("record_uuid").isNull().alias("_k2"),
        F.col("record_uuid").alias("record_uuid"),
        F.col("ingestion_timestamp").alias("ingestion_timestamp"),
    )
    winners = feed_stream.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min(order).alias("w"))
    return winners.select("customer_id", "w.record_uuid", "w.ingestion_timestamp")


def run(
    spark: SparkSession, feed_folder: str, out_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process the available feed files and return the current latest-state table."""
    stream = latest_per_customer(file_stream(spark, feed_folder, FEED_SCHEMA, files_per_batch))
    changes = f"{out_root}/changes"
    run_until_caught_up(stream, f"{out_root}/checkpoint", batch_writer({changes: lambda b: b}))
    return current_state(spark, out_root)


def current_state(spark: SparkSession, out_root: str) -> DataFrame:
    log = read_batches(spark, f"{out_root}/changes", STATE_SCHEMA)
    return keep_latest(log, columns=["record_uuid", "ingestion_timestamp"])
