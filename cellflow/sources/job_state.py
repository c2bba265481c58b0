"""Folders in which a job keeps its state from one call to the next."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.session import warehouse_root
from cellflow.sources.store import unique_name
from cellflow.sources.tables import table_path

FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]
INPUTS_SCHEMA = "folder string, file_path string, file_size bigint, file_modification_time timestamp"


def source_tag(source_dir: str) -> str:
    """A short folder name for an input folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]


def input_files(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Path, size and time of every file of an input table, from a listing: no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(source_dir, name))
    return files.select("path", "length", "modificationTime").toDF(*FILE_COLUMNS)


def state_folder(spark: SparkSession, kind: str, source_dir: str, name: str) -> str:
    """The folder in which the job ``kind`` keeps its progress over one input table.

    A later call gets the same folder while the table only gains files, so the job goes on
    where it stopped. When a file that the job has seen was changed or removed, it gets a
    new folder and starts afresh. Only one call at a time may run a job over a table.
    """
    root = f"{warehouse_root(spark)}/state/{kind}/{source_tag(source_dir)}"
    files = input_files(spark, source_dir, name)
    folder = None
    try:
        seen = spark.read.schema(INPUTS_SCHEMA).parquet(f"{root}/_inputs")
        folder = seen.agg(F.max("folder")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    if folder:
        known = seen.where(F.col("folder") == folder).select(*FILE_COLUMNS)
        if known.join(files, FILE_COLUMNS, "left_anti").isEmpty():
            files = files.join(known, FILE_COLUMNS, "left_anti")
        else:
            folder = None
    folder = folder or unique_name("run")
    files.select(F.lit(folder).alias("folder"), *FILE_COLUMNS).coalesce(1).write.mode("append").parquet(f"{root}/_inputs")
    return f"{root}/{folder}"
