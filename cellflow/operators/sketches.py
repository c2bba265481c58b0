"""Approximate aggregates with stated error bounds.

Spark's sketch aggregates combine partial sketches map-side, so a group
holding a large share of all rows costs one small sketch per task rather than
a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the distinct-count sketch's registers: a standard error below 1%.
SKETCH_SIZE = 14
# Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column) -> Column:
    """Distinct non-NULL values of a group within a few percent; small groups are counted exactly or nearly so."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_SIZE))), F.lit(0)).cast("bigint")


def approx_quantiles(c: Column, probs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles of ``c`` (as doubles) at ``probs``."""
    return F.percentile_approx(c.cast("double"), probs, accuracy)


def heavy_hitters(items: DataFrame, key: str, min_share: float) -> DataFrame:
    """(key, est_count) for keys holding at least ``min_share`` of the rows of ``items``.

    Counts are combined map-side per key, so a dominant key never gathers its
    rows in one task; the total is a scalar subquery.
    """
    total = items.select(F.count(F.lit(1))).scalar()
    counts = items.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(min_share) * total)
