"""Engagement log read as a stream.

A resent session repeats its whole row, so a batch is compared with the stored
sessions of the same start days only. Their ids are stored in order of the day, so
that files of other days are skipped. No session is too late: the stored session
ids, not a watermark, tell which ones were seen.

Daily counts are additive, so each batch stores its partial counts and the
distinct (day, content type, viewer) triples it saw; the daily table sums the
partials and counts distinct viewers over the triples. Every session counts in
its start day however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.functions.dates import utc_day
from cellflow.functions.text import norm
from cellflow.sources.tables import SESSION_COLUMNS, SESSION_SCHEMA
from cellflow.streaming.sinks import batch_writer, file_stream, read_batches, run_until_caught_up

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("total_watch_minutes", T.DoubleType()),
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("session_id", T.LongType()), T.StructField("day", T.DateType())])
VIEWER_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("customer_id", T.LongType()),
    ]
)


def new_sessions(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """The batch's sessions, each once, that no earlier batch has stored."""
    batch = batch.dropDuplicates(["session_id"]).withColumn("_day", utc_day(F.col("started_at")))
    days = [r[0] for r in batch.select("_day").distinct().collect()]  # at most one per calendar day
    touched = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False))
    seen = read_batches(batch.sparkSession, seen_path, SEEN_SCHEMA, before=batch_id).where(touched)
    same = F.col("_day").eqNullSafe(F.col("day")) & batch["session_id"].eqNullSafe(seen["session_id"])
    return batch.join(seen, same, "left_anti").drop("_day")


def _seen(sessions: DataFrame) -> DataFrame:
    """Session ids with their start days; each file holds few days, and a busy day takes several files."""
    return sessions.select("session_id", utc_day(F.col("started_at")).alias("day")).repartitionByRange("day", "session_id")


def _write_new(out_root: str, targets: dict):
    """A foreachBatch function that passes only new sessions to ``targets`` and remembers them."""
    seen_path = f"{out_root}/seen"
    write = batch_writer({**targets, seen_path: _seen})

    def run(batch: DataFrame, batch_id: int) -> None:
        new = new_sessions(batch, batch_id, seen_path).persist()
        try:
            write(new, batch_id)
        finally:
            new.unpersist()

    return run


def _keys(df: DataFrame) -> DataFrame:
    return df.withColumns({"day": utc_day(F.col("started_at")), "content_type": norm(F.col("content_type"))})


def batch_partials(batch: DataFrame) -> DataFrame:
    return _keys(batch).groupBy("day", "content_type").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("watch_time_minutes").alias("total_watch_minutes")
    )


def batch_viewers(batch: DataFrame) -> DataFrame:
    return _keys(batch).where(F.col("customer_id").isNotNull()).select("day", "content_type", "customer_id").distinct()


def run_daily(spark: SparkSession, sessions_folder: str, out_root: str, files_per_batch: int | None = None
) -> DataFrame:
    stream = file_stream(spark, sessions_folder, SESSION_SCHEMA, files_per_batch)
    writer = _write_new(out_root, {f"{out_root}/partials": batch_partials, f"{out_root}/viewers": batch_viewers})
    run_until_caught_up(stream, f"{out_root}/checkpoint", writer)
    return daily_table(spark, out_root)


def daily_table(spark: SparkSession, out_root: str) -> DataFrame:
    partials = read_batches(spark, f"{out_root}/partials", PARTIAL_SCHEMA)
    viewers = read_batches(spark, f"{out_root}/viewers", VIEWER_SCHEMA)
    counts = partials.groupBy("day", "content_type").agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.sum("total_watch_minutes").alias("total_watch_minutes")
    )
    distinct_viewers = (
        viewers.distinct()
        .groupBy("day", "content_type")
        .agg(F.count(F.lit(1)).alias("viewers"))
        .withColumnsRenamed({"day": "_day", "content_type": "_ct"})
    )
    # NULL content type is a group of its own, so the keys are matched null-safely.
    same_key = (counts["day"] == distinct_viewers["_day"]) & counts["content_type"].eqNullSafe(distinct_viewers["_ct"])
    joined = counts.join(distinct_viewers, same_key, "left")
    return joined.select(
        "day", "content_type", "sessions", F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"), "total_watch_minutes"
    )


def run_dedup_append(spark: SparkSession, sessions_folder: str, out_root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each session once to ``<out_root>/sessions``; return the sessions table."""
    stream = file_stream(spark, sessions_folder, SESSION_SCHEMA, files_per_batch)
    table = f"{out_root}/sessions"
    run_until_caught_up(stream, f"{out_root}/checkpoint", _write_new(out_root, {table: lambda b: b.select(*SESSION_COLUMNS)}))
    return read_batches(spark, table, SESSION_SCHEMA)
