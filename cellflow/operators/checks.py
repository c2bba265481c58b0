"""Data-quality checks. Each check returns the violating rows, so an empty result passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(value, n_records) for non-NULL values of ``column`` held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_range(df: DataFrame, column: str, lo: float, hi: float, where: Column | None = None) -> DataFrame:
    """Rows meeting ``where`` whose ``column`` lies outside [lo, hi]; NULL passes."""
    outside = (F.col(column) < lo) | (F.col(column) > hi)
    cond = outside if where is None else where & outside
    return df.where(F.coalesce(cond, F.lit(False)))


def key_check_failures(tables: dict[str, tuple[DataFrame, str]]) -> dict[tuple[str, str, str], DataFrame]:
    """The failing rows of the not-null and unique tests, per (table, column, test)."""
    out = {}
    for table_name, (df, column) in tables.items():
        out[(table_name, column, "not_null")] = check_not_null(df, column)
        out[(table_name, column, "unique")] = check_unique(df, column)
    return out


def key_check_report(failures: dict[tuple[str, str, str], DataFrame]) -> DataFrame:
    """(table_name, column_name, test, failures): one row per test, counting its failing rows."""
    parts = [
        rows.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures"
        )
        for (table_name, column, test), rows in failures.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_columns(df: DataFrame) -> DataFrame:
    """(column_name, n_rows, n_null, n_blank, n_distinct) for every column of ``df``.

    Counts of rows, NULLs and blanks come from one aggregation pass. Exact
    distinct counts unpivot the columns into (column, value) pairs and count
    distinct pairs: the pairs are combined map-side before the shuffle, and the
    shuffle spreads on (column, value) rather than on one column.
    Text compares byte for byte; doubles compare by value (-0.0 equals 0.0).
    """
    fields = df.schema.fields
    simple = []
    for f in fields:
        c = F.col(f.name)
        simple.append(F.count_if(c.isNull()).alias(f"n_null__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            simple.append(F.count_if(c.isNotNull() & (F.trim(c) == "")).alias(f"n_blank__{f.name}"))
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *simple)
    stack = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col("n_rows"),
                        F.col(f"n_null__{f.name}").alias("n_null"),
                        (F.col(f"n_blank__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")).alias("n_blank"),
                    )
                    for f in fields
                ]
            )
        ).alias("s")
    ).select("s.*")

    def as_text(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(c)  # long texts are shuffled as digests
        return c.cast("string")

    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("v")) for f in fields])).alias("p")
    ).select("p.*").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return stack.join(distinct, "column_name", "left").select(
        "column_name", "n_rows", "n_null", "n_blank", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )


def check_reference(df: DataFrame, column: str, referenced: DataFrame) -> DataFrame:
    """(missing_value, n_rows) for non-NULL values of ``column`` that ``referenced`` lacks in its column of that name."""
    used = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return used.join(referenced.select(column), column, "left_anti").select(F.col(column).cast("long").alias("missing_value"), "n_rows")
