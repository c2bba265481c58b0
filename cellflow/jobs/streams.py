"""Streaming jobs run over the input tables until caught up. A later call goes on with files that arrived since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.session import apply_job_conf
from cellflow.sources.job_state import state_folder
from cellflow.sources.tables import FEED, SESSIONS
from cellflow.streaming import customer_state, engagement, payment_monitor


def stream_path(source_dir: str, name: str) -> str:
    """A path pattern that streams a table whether it is one file or a folder of part files."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def streaming_customer_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest raw record from the feed read as a stream."""
    apply_job_conf(spark)
    return customer_state.run(spark, stream_path(source_dir, FEED), state_folder(spark, "stream-customer-state", source_dir, FEED))


def streaming_engagement_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, viewers and watch minutes per day and content type from the log read as a stream."""
    apply_job_conf(spark)
    return engagement.run_daily(spark, stream_path(source_dir, SESSIONS), state_folder(spark, "stream-engagement", source_dir, SESSIONS))


def streaming_session_dedup_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append each session once into the sessions table from the log read as a stream."""
    apply_job_conf(spark)
    return engagement.run_dedup_append(spark, stream_path(source_dir, SESSIONS), state_folder(spark, "stream-sessions", source_dir, SESSIONS))


def streaming_payment_issue_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with payment issues, following each customer's latest record."""
    apply_job_conf(spark)
    return payment_monitor.run(spark, stream_path(source_dir, FEED), state_folder(spark, "stream-payments", source_dir, FEED))
