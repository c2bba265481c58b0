"""Reading source tables and cutting lineage with written tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellflow.session import new_run_folder

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then scan files that every executor sees, so a lost executor never
    forces the work before this point to run again. Nothing reads the shuffle files of the
    write afterwards, so Spark is told to free them at once.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, f"llm/{kind}")
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, kind: str, key: str) -> DataFrame:
    """Like ``stored``, but in buckets of ``key``: a join on it reads these rows in place and moves the other side only.

    Spark keeps buckets only for named tables, so the files have a name until they are read back.
    """
    spark = df.sparkSession
    name = f"{kind}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))  # as many as the other side of a join gets
    df.write.format("parquet").bucketBy(buckets, key).option("path", new_run_folder(spark, f"llm/{kind}")).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # the name alone; the files stay
