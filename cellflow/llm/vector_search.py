"""Nearest neighbours by permutation index.

Every vector is represented by the order in which it sees a fixed set of pivots, nearest
first, and posted in the inverted files of its first pivots. A query reads the files of its
own first pivots, ranks what they hold by the footrule distance between the pivot orders,
and compares the nearer part exactly. Queries and vectors meet in blocks of bounded size, so
no task holds more than one block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
POSTED = 16  # files each vector is posted in
READ = 8  # files each query reads
COMPARED = 0.8  # nearest share, by footrule, of a query's candidates that is compared exactly
BLOCK, QUERY_BLOCK = 16_384, 4_096
FEWEST = 256  # candidates compared at least


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero or hold null or non-finite components."""
    values = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0)
    )


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot in each vector's order; ``POSTED`` for those beyond its files."""
    order = np.argsort(-(vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ pivots.T, axis=1, kind="stable")[:, :POSTED]
    places = np.full((len(vectors), len(pivots)), POSTED, np.int8)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int8)[None, :], axis=1)
    return places


def search_block(query_ids, queries, ids, vectors, pivots, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, inner product) of the ``k`` best vectors found per query; ``ids`` ascend."""
    places, own = pivot_places(vectors, pivots), pivot_places(queries, pivots)
    files = [np.flatnonzero(places[:, p] < POSTED) for p in range(len(pivots))]
    found = []
    for query_id, query, order in zip(query_ids, queries, own):
        posted = np.zeros(len(ids), bool)
        for p in np.argsort(order, kind="stable")[:READ]:
            posted[files[p]] = True
        at = np.flatnonzero(posted)
        if len(at) < FEWEST:
            at = np.arange(len(ids))
        footrule = np.abs(places[at] - order).sum(1, dtype=np.int32)
        compared = max(FEWEST, int(len(at) * COMPARED))
        if compared < len(at):
            at = at[footrule <= np.partition(footrule, compared)[compared]]
        at = at[ids[at] != query_id]
        if len(at) > k:
            rough = vectors[at] @ query
            at = at[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
        scores = (vectors[at] * query).sum(1)
        best = np.argsort(-scores, kind="stable")[:k]
        found += [(query_id, ids[at[b]], scores[b]) for b in best]
    return found


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest rows of ``vectors`` (vec_id, embedding) for those rows where the SQL condition ``queries`` holds.

    Nearness is the largest inner product in double precision; ties go to the smaller vec_id.
    Returns query_id, rank (from 1), vec_id, score; fewer than ``k`` rows if there are fewer
    candidates. A query is not its own candidate. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do those whose length differs from the most
    common one. Of rows with the same vec_id one takes part. An empty table gives no rows.
    """
    usable = usable_vectors(vectors)
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = usable.where(F.size("embedding") == (sizes["size"] if sizes else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["embedding"] for r in sample] or [[1.0]])
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)

    total = sizes["count"] if sizes else 0
    blocks, query_blocks = -(-total // BLOCK) or 1, -(-total // (QUERY_BLOCK * 20)) or 1
    spread = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    asked = rows.where(queries).withColumn("query_block", own(query_blocks)).withColumn("block", F.explode(spread(blocks)))
    held = rows.withColumn("block", own(blocks)).withColumn("query_block", F.explode(spread(query_blocks)))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            found = search_block(
                asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), held["vec_id"].to_numpy(), np.stack(held["embedding"]), pivots, k
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["block", "query_block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
