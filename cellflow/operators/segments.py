"""Customer segments by k-means on standardized features.

MLlib's k-means|| seeds and iterates the clustering on the cluster. The
result is then driven to an exact fixed point with further Lloyd steps in
DataFrame form: centres are recomputed as the mean point of each segment
(k rows reach the driver) and every customer is reassigned to the nearest
centre, until no assignment changes. At the fixed point each customer lies
in a segment whose centre is nearest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, features: list[str]) -> DataFrame:
    """Replace each feature with (x - mean) / population std over ``df``; a constant feature becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    out = df
    for c in features:
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(std) if std else F.lit(0.0))
    return out


def _nearest(features: list[str], centres: list[list[float]]) -> Column:
    dists = [
        reduce(lambda a, b: a + b, [(F.col(f) - F.lit(float(ctr[i]))) ** 2 for i, f in enumerate(features)])
        for ctr in centres
    ]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def _centres(df: DataFrame, features: list[str], k: int) -> list[list[float]] | None:
    rows = df.groupBy("segment").agg(*[F.avg(f).alias(f) for f in features]).collect()
    if len(rows) < k:
        return None
    by_seg = {r["segment"]: [r[f] for f in features] for r in rows}
    return [by_seg[j] for j in range(k)]


def kmeans_fixed_point(points: DataFrame, features: list[str], k: int = 4, seed: int = 7, max_steps: int = 50) -> DataFrame:
    """(id columns..., segment) at a k-means fixed point with all ``k`` segments non-empty."""
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", predictionCol="segment", maxIter=100, tol=0.0).fit(vec)
    assigned = model.transform(vec).drop("_v").withColumn("segment", F.col("segment").cast("int"))
    assigned = assigned.checkpoint(eager=True)
    for _ in range(max_steps):
        centres = _centres(assigned, features, k)
        if centres is None:
            raise RuntimeError("k-means left a segment empty")
        moved = assigned.withColumn("_next", _nearest(features, centres))
        changed = moved.where(F.col("_next") != F.col("segment")).limit(1).count()
        assigned = moved.withColumn("segment", F.col("_next")).drop("_next").checkpoint(eager=True)
        if changed == 0:
            return assigned
    raise RuntimeError("k-means did not reach a fixed point")
