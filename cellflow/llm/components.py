"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.store import stored


def _stars(edges: DataFrame, below_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    With ``below_only`` a node moves only neighbours smaller than itself (and itself);
    otherwise it moves the larger ones. Alternating both keeps components intact and
    shrinks their depth to one in a logarithmic number of steps.
    """
    if below_only:
        sides = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    else:
        sides = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    joined = sides.join(least, "u")
    if below_only:
        moved = joined.select(F.col("least").alias("a"), F.col("v").alias("b")).union(
            least.select(F.col("least").alias("a"), F.col("u").alias("b"))
        )
    else:
        moved = joined.where("v > u").select(F.col("least").alias("a"), F.col("v").alias("b"))
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Null ends and self-links are ignored; repeated links are harmless; no links give no rows.
    """
    edges = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen:
            break
        seen = mark
        edges = stored(_stars(_stars(edges, below_only=False), below_only=True), "links")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
