"""Incremental loading with a commit log.

The feed arrives as loads (rows sharing one ingestion time). Each commit
writes whole loads into a new ``commit=<id>`` folder and then appends one row
per load to the commit log. Readers see only folders named in the log, so a
stop between the two steps leaves an unrecorded folder that no reader sees,
and the restart writes those loads again into a fresh folder. No load is lost,
repeated or half-visible, and nothing is ever deleted. Small loads share a commit, so that a
backlog needs few scans of the feed; a load of ``ROWS_PER_COMMIT`` rows or more has its own, so
that a restart repeats little. A load that has gained rows since
its commit is committed again as a whole; its last commit counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators.dedup import keep_latest
from cellflow.sources.store import read_stored, unique_name
from cellflow.sources.tables import FEED_COLUMNS, FEED_SCHEMA

LOG_SCHEMA = "load_time timestamp_ntz, row_count bigint, commit_no bigint, folder string"
STATE_COLUMNS = ["record_uuid", "ingestion_timestamp"]
ROWS_PER_COMMIT = 50_000_000
COMPACT_EVERY = 16  # commits between full versions of the customer state


def _all_commits(spark: SparkSession, log_path: str) -> DataFrame:
    """Every row ever logged: (load_time, row_count, commit_no, folder); empty when nothing is committed yet."""
    try:
        return read_stored(spark, log_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def committed_loads(spark: SparkSession, log_path: str) -> DataFrame:
    """The last commit of each load: (load_time, row_count, commit_no, folder)."""
    last = F.max_by(F.struct("row_count", "commit_no", "folder"), "commit_no").alias("last")
    return _all_commits(spark, log_path).groupBy("load_time").agg(last).select("load_time", "last.*")


def pending_loads(feed: DataFrame, log: DataFrame, rows_per_commit: int) -> list[list]:
    """Load times whose rows in the feed are not all in the log, ascending, in one list per commit.

    Loads share a commit while they have at most ``rows_per_commit`` rows together. Only the
    distinct load times (one per daily load) reach the driver.
    """
    loads = feed.groupBy(F.col("ingestion_timestamp").alias("load_time")).agg(F.count(F.lit(1)).alias("rows"))
    pending = loads.join(log.select("load_time", "row_count"), "load_time", "left").where("row_count is null or rows > row_count")
    commits, size = [], rows_per_commit
    for load in pending.select("load_time", "rows").orderBy("load_time").collect():
        size += load["rows"]
        if size > rows_per_commit:
            commits.append([])
            size = load["rows"]
        commits[-1].append(load["load_time"])
    return commits


def _log_commit(counts: DataFrame, commit_no: int, folder: str, log_path: str) -> None:
    counts.select(
        "load_time", "row_count", F.lit(commit_no).cast("bigint").alias("commit_no"), F.lit(folder).alias("folder")
    ).coalesce(1).write.mode("append").parquet(log_path)


def append_loads(
    feed: DataFrame,
    bronze_root: str,
    log_path: str,
    rows_per_commit: int = ROWS_PER_COMMIT,
    max_commits: int | None = None,
) -> DataFrame:
    """Append pending loads to the bronze table, whole loads per commit; return the commit log."""
    spark = feed.sparkSession
    log = committed_loads(spark, log_path)
    next_commit = (log.select(F.max("commit_no")).first()[0] or 0) + 1
    for commit_no, load_times in enumerate(pending_loads(feed, log, rows_per_commit)[:max_commits], next_commit):
        folder = unique_name("commit")
        path = f"{bronze_root}/{folder}"
        feed.where(F.col("ingestion_timestamp").isin(load_times)).select(*FEED_COLUMNS).write.mode("errorifexists").parquet(path)
        counts = read_stored(spark, path).groupBy(F.col("ingestion_timestamp").alias("load_time")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        _log_commit(counts, commit_no, folder, log_path)
    return committed_loads(spark, log_path)


def read_bronze(spark: SparkSession, bronze_root: str, log_path: str) -> DataFrame:
    """The committed bronze rows: only commit folders named in the log are read, and of each load its last commit."""
    current = committed_loads(spark, log_path)
    folders = [r["folder"] for r in current.select("folder").distinct().collect()]
    if not folders:
        return spark.createDataFrame([], FEED_SCHEMA)
    rows = spark.read.parquet(*[f"{bronze_root}/{f}" for f in sorted(folders)])
    replaced = _all_commits(spark, log_path).join(current, ["load_time", "folder"], "left_anti")
    replaced = replaced.select(F.col("load_time").alias("ingestion_timestamp"), "folder")
    rows = rows.select(*FEED_COLUMNS, F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"))
    return rows.join(F.broadcast(replaced), ["ingestion_timestamp", "folder"], "left_anti").select(*FEED_COLUMNS)


def _state_at(spark: SparkSession, state_root: str, log: DataFrame) -> DataFrame | None:
    """The customer state after the last commit: the winners over the commits since the last full version."""
    last = log.agg(F.max("commit_no")).first()[0]
    if not last:
        return None
    since = log.where(F.col("commit_no") >= last - last % COMPACT_EVERY).select("folder").distinct().collect()
    return keep_latest(spark.read.parquet(*[f"{state_root}/{r['folder']}" for r in since]), columns=STATE_COLUMNS)


def upsert_loads(
    feed: DataFrame,
    state_root: str,
    rows_per_commit: int = ROWS_PER_COMMIT,
    max_commits: int | None = None,
) -> DataFrame:
    """Merge pending loads into the customer state table, in ascending load order.

    Each commit appends the winners of its loads and then logs the loads; every
    ``COMPACT_EVERY``-th commit writes the whole state instead, so that readers merge few
    files. The winner per customer has the latest ingestion time, then the smallest
    record id: an order-independent choice, so merging a batch of loads at once equals
    merging them one at a time. Returns the latest committed state.
    """
    spark = feed.sparkSession
    log_path = f"{state_root}/_commits"
    log = committed_loads(spark, log_path)
    last = log.agg(F.max("commit_no")).first()[0] or 0
    for commit_no, load_times in enumerate(pending_loads(feed, log, rows_per_commit)[:max_commits], last + 1):
        loads = feed.where(F.col("ingestion_timestamp").isin(load_times))
        incoming = loads.select("customer_id", *STATE_COLUMNS)
        if commit_no % COMPACT_EVERY == 0:
            incoming = incoming.unionByName(_state_at(spark, state_root, _all_commits(spark, log_path)))
        folder = unique_name("v")
        keep_latest(incoming, columns=STATE_COLUMNS).write.mode("errorifexists").parquet(f"{state_root}/{folder}")
        counts = loads.groupBy(F.col("ingestion_timestamp").alias("load_time")).agg(F.count(F.lit(1)).alias("row_count"))
        _log_commit(counts, commit_no, folder, log_path)
    state = _state_at(spark, state_root, _all_commits(spark, log_path))
    if state is None:
        return spark.createDataFrame([], "customer_id bigint, record_uuid string, ingestion_timestamp timestamp_ntz")
    return state
