"""Exactly-once per-batch sinks and stream helpers.

Each micro-batch writes its outputs into a new ``batch_id=N/attempt=<id>``
folder and then appends a commit record (batch id, attempt) to the output's
``_commits`` log. Readers take, for every batch id, the latest committed
attempt. A batch replayed after a failure writes a new attempt and supersedes
the old one, so nothing is counted twice and nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellflow.sources.store import append_rows

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"
COMMIT_SCHEMA = "batch_id long, attempt string, committed_at timestamp"
BATCH_BYTES_CONF = "spark.cellflow.stream.batchBytes"
BATCH_BYTES = 32 << 30


def batch_writer(targets: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing ``fn(batch)`` under each ``path`` and committing it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        for path, fn in targets.items():
            fn(batch).write.mode("errorifexists").parquet(f"{path}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={attempt}")
        now = datetime.now(timezone.utc)
        for path in targets:
            append_rows(batch.sparkSession, [(batch_id, attempt, now)], COMMIT_SCHEMA, f"{path}/_commits")

    return write


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None, with_batch: bool = False
) -> DataFrame:
    """Rows of the latest committed attempt of every batch stored at ``path`` (empty before the first).

    ``before`` leaves out that batch and later ones, so a replayed batch does not see itself.
    ``with_batch`` adds each row's batch id.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType()), T.StructField(ATTEMPT_COL, T.StringType())])
    try:
        commits = spark.read.parquet(f"{path}/_commits")
        data = spark.read.schema(full).option("basePath", path).parquet(path)
    except Exception as exc:
        if _missing(exc):
            return spark.createDataFrame([], T.StructType(full.fields[:-1]) if with_batch else schema)
        raise
    if before is not None:
        commits = commits.where(F.col(BATCH_COL) < before)
    latest = Window.partitionBy(BATCH_COL).orderBy(F.col("committed_at").desc(), F.col(ATTEMPT_COL).desc())
    current = commits.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(BATCH_COL, ATTEMPT_COL)
    return data.join(current, [BATCH_COL, ATTEMPT_COL], "left_semi").drop(ATTEMPT_COL, *([] if with_batch else [BATCH_COL]))


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` (a path or pattern) in file order.

    A micro-batch takes ``files_per_batch`` files or, by default, files of up to
    ``spark.cellflow.stream.batchBytes`` bytes together (at least one file).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES)))
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "update") -> None:
    """Process everything available now in bounded micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
