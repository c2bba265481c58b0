"""Engagement-log analyses.

Sessions are delivered at least once; a resent session repeats its whole row,
so keeping any one row per session_id removes resends exactly. Activity per
customer is heavily skewed, so per-customer work aggregates before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.dates import month_start, utc_day
from cellflow.functions.numbers import percent
from cellflow.functions.text import norm

HOUR_MICROS = 3_600_000_000


def dedup_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id (shuffles on the uniformly spread session id)."""
    return sessions.dropDuplicates(["session_id"])


def watch_time_by_plan(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Sessions, viewers and watch minutes per (plan, content type) of known customers.

    Sessions are first reduced to one row per (customer, content type), which
    collapses a heavy viewer before the join with the customer table.
    """
    per_customer = (
        dedup_sessions(sessions)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", norm(F.col("content_type")).alias("content_type"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("watch_time_minutes").alias("w"),
            F.count("watch_time_minutes").alias("nw"),
        )
    )
    joined = per_customer.join(customers.select("customer_id", "plan_type"), "customer_id")
    return joined.groupBy("plan_type", "content_type").agg(
        F.sum("n").cast("bigint").alias("n_sessions"),
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("w").alias("total_watch_minutes"),
        (F.sum("w") / F.sum("nw")).alias("avg_watch_minutes"),
    )


def late_sessions(sessions: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC start day: sessions, sessions more than a day late, and the worst delay in hours."""
    deduped = dedup_sessions(sessions)
    delay = F.unix_micros("received_at") - F.unix_micros("started_at")
    return deduped.groupBy(utc_day(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(delay > F.lit(late_after_hours * HOUR_MICROS)).alias("n_late"),
        (F.max(delay) / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
    )


def daily_engagement(sessions: DataFrame) -> DataFrame:
    """Per UTC start day and content type: sessions, distinct viewers and watch minutes."""
    deduped = dedup_sessions(sessions)
    return deduped.groupBy(utc_day(F.col("started_at")).alias("day"), norm(F.col("content_type")).alias("content_type")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("customer_id").alias("viewers"),
        F.sum("watch_time_minutes").alias("total_watch_minutes"),
    )


def engagement_by_network(sessions: DataFrame) -> DataFrame:
    """Per (network, content type): sessions, distinct viewers, total and mean watch minutes.

    Network and content type are lower-cased and trimmed; NULL forms its own group.
    """
    deduped = dedup_sessions(sessions)
    return deduped.groupBy(norm(F.col("network")).alias("network"), norm(F.col("content_type")).alias("content_type")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("customer_id").alias("n_viewers"),
        F.sum("watch_time_minutes").alias("total_watch_minutes"),
        F.avg("watch_time_minutes").alias("avg_watch_minutes"),
    )


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Each session once, categories normalized; a video watch time outside 0..240 minutes becomes NULL."""
    kind, minutes = norm(F.col("content_type")), F.col("watch_time_minutes")
    return dedup_sessions(sessions).select(
        "session_id",
        "customer_id",
        kind.alias("content_type"),
        F.when(F.coalesce(kind != "video", F.lit(True)) | minutes.between(0, 240), minutes).alias("watch_time_minutes"),
        norm(F.col("network")).alias("network"),
        "started_at",
        "received_at",
    )


def viewer_retention(sessions: DataFrame) -> DataFrame:
    """Per month of first session and months since: viewers who returned, also in percent of the cohort.

    A viewer's sessions shrink to one row per month before anything moves.
    """
    months = sessions.where("customer_id is not null and started_at is not null").select(
        "customer_id", month_start(utc_day(F.col("started_at"))).alias("month")
    ).distinct()
    joined = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = joined.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("viewers"))
    cohort = F.max("viewers").over(Window.partitionBy("cohort_month"))  # all of a cohort are active in its first month
    return counts.withColumn("retention_pct", percent(F.col("viewers"), cohort))


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per UTC day and network: the most sessions open at one instant, and the earliest such instant.

    A session counts from its start up to, not including, its end. It is split at full hours,
    so each hour is counted on its own and no task has to order a whole day of a busy network.
    """
    start = F.unix_micros("started_at")
    minutes = F.col("watch_time_minutes")
    spans = dedup_sessions(sessions).where((minutes > 0) & (minutes <= 240)).select(
        norm(F.col("network")).alias("network"), start.alias("start"), (start + F.round(minutes * 60_000_000).cast("long")).alias("end")
    ).where("end > start")
    hour = F.lit(HOUR_MICROS)
    hours = spans.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour))))
    changes = hours.select(
        "network",
        "hour",
        F.explode(
            F.array(
                F.struct(F.greatest("start", F.col("hour") * hour).alias("at"), F.lit(1).alias("change")),
                F.struct(F.least("end", (F.col("hour") + 1) * hour).alias("at"), F.lit(-1).alias("change")),
            )
        ).alias("c"),
    ).groupBy("network", "hour", "c.at").agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("network", "hour").orderBy("at"))
    peaks = changes.withColumn("open", running).where("open > 0").groupBy(
        utc_day(F.timestamp_micros("at")).alias("day"), "network"
    ).agg(F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("peak"))
    return peaks.select(
        "day", "network", (-F.col("peak.less")).alias("peak_sessions"), F.timestamp_micros("peak.at").alias("peak_at")
    )
