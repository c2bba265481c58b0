"""Engagement-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.dates import utc_day
from cellflow.functions.text import norm
from cellflow.operators.checks import check_range
from cellflow.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from cellflow.plans import engagement
from cellflow.plans.lake import Lakehouse
from cellflow.sources.tables import read_sessions


def engagement_session_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sessions table with each resent session once."""
    lake = Lakehouse.shared(spark, source_dir)
    return lake.store_result(engagement.dedup_sessions(read_sessions(spark, source_dir)), "silver", "engagement_sessions")


def engagement_watch_time_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, viewers and watch minutes per plan and content type."""
    customers = Lakehouse.shared(spark, source_dir).silver().customers
    return engagement.watch_time_by_plan(read_sessions(spark, source_dir), customers)


def late_session_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start day, sessions more than a day late and the worst delay."""
    return engagement.late_sessions(read_sessions(spark, source_dir)).orderBy("day")


def approx_distinct_viewers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct viewers per day and content type within 5%, from mergeable sketches.

    Resends repeat the viewer and change no distinct count, so no dedup shuffle is needed.
    """
    sessions = read_sessions(spark, source_dir).select(
        utc_day(F.col("started_at")).alias("day"), norm(F.col("content_type")).alias("content_type"), "customer_id"
    )
    return sessions.groupBy("day", "content_type").agg(approx_distinct(F.col("customer_id")).alias("est_viewers"))


def approx_watch_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile watch time per content type."""
    sessions = engagement.dedup_sessions(read_sessions(spark, source_dir)).where(F.col("watch_time_minutes").isNotNull())
    q = approx_quantiles(F.col("watch_time_minutes"), [0.5, 0.9, 0.99])
    return sessions.groupBy(norm(F.col("content_type")).alias("content_type")).agg(
        F.count(F.lit(1)).alias("n_sessions"), q.alias("q")
    ).select("content_type", "n_sessions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_viewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers behind at least one percent of all distinct sessions."""
    sessions = engagement.dedup_sessions(read_sessions(spark, source_dir).select("session_id", "customer_id"))
    return heavy_hitters(sessions, "customer_id", 0.01).select("customer_id", F.col("est_count").alias("est_sessions"))


def engagement_by_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, viewers and watch minutes per network and content type."""
    return engagement.engagement_by_network(read_sessions(spark, source_dir))


def silver_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean sessions table; sessions that fail the watch-time test on it are stored beside it."""
    lake = Lakehouse.shared(spark, source_dir)
    table = lake.store_result(engagement.clean_sessions(read_sessions(spark, source_dir)), "silver", "silver_engagement")
    outside = check_range(table, "watch_time_minutes", 0, 240, where=F.col("content_type") == "video")
    lake.store_result(outside, "quality", "silver_engagement_watch_time_range")
    return table


def viewer_retention_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Viewers who return in the months after their first session, per month of first session."""
    return engagement.viewer_retention(read_sessions(spark, source_dir)).orderBy("cohort_month", "months_since")


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's highest number of simultaneous sessions per network, and when it was reached."""
    return engagement.peak_concurrency(read_sessions(spark, source_dir)).orderBy("day", "network")
