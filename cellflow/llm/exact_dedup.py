"""Documents with equal texts, found by looking at ever more of them.

A text whose length and beginning no other text shares has no copy and is not looked at any
further. Only the others are hashed in full. Which lengths and beginnings repeat is kept in a
bitmap of fixed size, so every task can hold it at any number of documents. Two beginnings may
fall on the same bit, which costs a full hash but changes no result.

Texts themselves are never moved: only their lengths, hashes and ids are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.bitmaps import with_possible
from cellflow.llm.store import stored

BEGINNING = 256  # characters that are hashed first


def exact_duplicates(docs: DataFrame, **more: Column) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are identical.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of its group),
    group_size, kept, and the columns given as ``more`` (expressions over ``docs``). Other
    columns of ``docs`` are ignored.

    Exactly one row of each group is kept, one with the largest doc_id; which one is open if
    rows repeat it. A null text counts as empty, and all empty texts are one group. Rows
    without a doc_id come last: one is kept only if its whole group has none. An empty table
    gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    length, beginning = F.octet_length(text), F.xxhash64(F.substring(text, 1, BEGINNING))
    repeated = docs.select(length.alias("length"), beginning.alias("beginning")).groupBy("length", "beginning").count().where("count > 1")

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), length.alias("length"), beginning.alias("beginning"), *(c.alias(n) for n, c in more.items()))
    digest = F.when(F.col("shared"), F.sha2("text", 256))
    rows = with_possible(rows, repeated, ["length", "beginning"], "shared")
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", digest.alias("digest"), *more), "text_marks")

    groups = rows.where("digest is not null").groupBy("digest").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
    groups = stored(groups, "text_groups")  # read from a table, so that the join can split a group that holds many rows
    grouped = rows.where("digest is not null").join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), *more
    )
    single = rows.where("digest is null").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *more)
    return grouped.union(single)
