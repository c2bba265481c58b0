"""Dense surrogate keys.

Keys are numbered 1, 2, ... with no gaps in a total order of the natural key.
The rows are range-partitioned on the order (sampled bounds, so each task
holds a slice of the key space), numbered within each partition, and shifted
by the row counts of the partitions before it. Only one count per partition
travels to the next step, so no step holds the whole dimension in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.session import new_run_folder


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str, partitions: int | None = None) -> DataFrame:
    """Number the (distinct) rows of ``df`` 1..n in ``order`` as ``id_col`` (bigint)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).withColumn("_at", F.monotonically_increasing_id())
    # Range bounds are sampled anew whenever the plan runs, so both reads below need the same stored rows.
    path = new_run_folder(spark, "keys")
    ranged.write.parquet(path)
    placed = spark.read.schema(ranged.schema).parquet(path).withColumn("_part", F.shiftright("_at", 33))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.col("_at") - F.shiftleft("_part", 33) + 1
    numbered = placed.join(F.broadcast(offsets), "_part")  # one row per partition
    return numbered.withColumn(id_col, (F.col("_offset") + local).cast("bigint")).drop("_part", "_at", "_offset")
