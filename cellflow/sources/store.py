"""Stored tables.

Two ways to store a table:

* ``write_table`` / ``write_and_read`` overwrite a folder that the calling job
  created itself in the same run (a run folder of the warehouse).
* ``publish`` / ``read_published`` keep a table at a caller-given root
  append-only: every publish writes a new version folder and then records it
  in the root's ``_published`` log; readers take the latest recorded version.
  Nothing is ever deleted, so a crash between the two steps leaves only an
  unrecorded folder that no reader sees.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the run-owned table at ``path`` with ``df`` and return a scan of what was written."""
    write_table(df, path)
    return read_stored(df.sparkSession, path)


def unique_name(prefix: str) -> str:
    """A folder name that sorts by creation time and never repeats."""
    return f"{prefix}={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def append_rows(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """Append a few metadata rows (a commit record) as a new file under ``path``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def publish(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; return the version folder."""
    spark = df.sparkSession
    version = unique_name("v")
    path = f"{table_root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    append_rows(spark, [(version, datetime.now(timezone.utc))], "version string, published_at timestamp", f"{table_root.rstrip('/')}/_published")
    return path


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest published version of the table at ``table_root``."""
    log = spark.read.parquet(f"{table_root.rstrip('/')}/_published")
    latest = log.orderBy(F.col("version").desc()).select("version").first()
    if latest is None:
        raise FileNotFoundError(f"nothing published at {table_root}")
    return spark.read.parquet(f"{table_root.rstrip('/')}/{latest['version']}")
