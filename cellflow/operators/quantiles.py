"""Exact medians without gathering a group in one task.

A group's values are never collected together. Mergeable quantile sketches
(combined map-side) give, per group, a narrow value range [lo, hi] that must
hold the middle ranks, because the sketch's rank error is at most
``1/accuracy`` of the group size. Values below ``lo`` are only counted. Only
the values inside the range are ranked exactly, so a group holding a large
share of all rows costs a slice of about ``8/accuracy`` of its rows instead of
its whole value list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BRACKET_ACCURACY = 10_000


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    conds = [left[k].eqNullSafe(right[f"_k{i}"]) for i, k in enumerate(keys)]
    return reduce(lambda a, b: a & b, conds)


def _renamed(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)})


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median", accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """(keys..., out): the median of the non-NULL ``value`` per group, NULL for a group without values.

    For n values sorted ascending the median is the middle value, or the mean
    of the two middle values when n is even. NULL keys form their own groups.
    """
    if not keys:
        raise ValueError("exact_median needs at least one grouping column")
    margin = 4.0 / accuracy
    base = df.select(*keys, F.col(value).cast("double").alias("_v"))
    stats = base.groupBy(*keys).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_br"),
    )
    bounds = _renamed(
        stats.where(F.col("_n") > 0).select(
            *keys,
            F.col("_br")[0].alias("_lo"),
            F.col("_br")[1].alias("_hi"),
            F.floor((F.col("_n") + 1) / 2).alias("_r1"),
            F.floor(F.col("_n") / 2 + 1).alias("_r2"),
        ),
        keys,
    )
    kk = [f"_k{i}" for i in range(len(keys))]
    valued = base.where(F.col("_v").isNotNull())
    tagged = valued.join(bounds, _null_safe_on(valued, bounds, keys)).select(*kk, "_v", "_lo", "_hi", "_r1", "_r2")
    below = tagged.where(F.col("_v") < F.col("_lo")).groupBy(*kk).agg(F.count(F.lit(1)).alias("_below"))
    inside = (
        tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*kk, "_v", "_r1", "_r2")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    below_b = below.withColumnsRenamed({k: f"{k}_b" for k in kk})
    same_group = reduce(lambda a, b: a & b, [inside[k].eqNullSafe(below_b[f"{k}_b"]) for k in kk])
    inside = inside.join(below_b, same_group, "left").drop(*[f"{k}_b" for k in kk])
    upto = Window.partitionBy(*kk).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_end", F.coalesce(F.col("_below"), F.lit(0)) + F.sum("_c").over(upto)).withColumn(
        "_start", F.col("_end") - F.col("_c") + 1
    )
    middle = ranked.groupBy(*kk).agg(
        F.max(F.when(F.col("_r1").between(F.col("_start"), F.col("_end")), F.col("_v"))).alias("_x1"),
        F.max(F.when(F.col("_r2").between(F.col("_start"), F.col("_end")), F.col("_v"))).alias("_x2"),
    )
    groups = stats.select(*keys)
    result = groups.join(middle, _null_safe_on(groups, middle, keys), "left")
    return result.select(*keys, ((F.col("_x1") + F.col("_x2")) / 2).alias(out))
