"""Bitmaps of fixed size that keep most rows of a large table out of a join.

A key sets one bit, chosen by its hash. Rows whose bit is not set have no partner and need
not be moved. Others may have one, which the join then decides. However many keys there are,
a bitmap takes ``2**SLOT_BITS`` bits at most, so every task can hold it; more keys only let
more rows through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 25  # 4 MB at most
PAGE = 1 << 15  # bits per row of a bitmap


def bitmap_pages(slots: DataFrame) -> DataFrame:
    """(page, bits) of the numbers in the column ``slot``."""
    return slots.groupBy(F.expr(f"slot div {PAGE}").alias("page")).agg(F.bitmap_construct_agg((F.col("slot") % PAGE).cast("long")).alias("bits"))


def _is_set(bits: Column, at: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("long"), (at % 8).cast("int")) == 1, F.lit(False))


def free_name(taken: list[str], name: str) -> str:
    """``name``, or a longer one if a column is called so."""
    while name in taken:
        name += "_"
    return name


def with_possible(rows: DataFrame, keys: DataFrame, on: list[str], name: str) -> DataFrame:
    """Add a flag that is false only where no row of ``keys`` has the same values in ``on``; null values have no partner."""
    slot = F.pmod(F.xxhash64(*on), F.lit(1 << SLOT_BITS))
    alike = keys.dropna(subset=on).select(*(F.col(c).cast(rows.schema[c].dataType) for c in on))
    own, page, bits = (free_name(rows.columns, c) for c in ("slot", "page", "bits"))
    pages = F.broadcast(bitmap_pages(alike.select(slot.alias("slot"))).toDF(page, bits))
    found = rows.withColumn(own, slot).withColumn(page, (F.col(own) / PAGE).cast("long")).join(pages, page, "left")
    return found.select(*rows.columns, _is_set(F.col(bits), F.col(own) % PAGE).alias(name))


def rows_in(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose values in ``on`` are in ``keys``; only rows that may be are moved."""
    possible = free_name(rows.columns, "possible")
    return with_possible(rows, keys, on, possible).where(possible).drop(possible).join(keys, on, "left_semi").select(rows.columns)


def rows_not_in(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The rows whose values in ``on`` are not in ``keys``; only rows that may be are moved."""
    possible = free_name(rows.columns, "possible")
    marked = with_possible(rows, keys, on, possible)
    rest = marked.where(possible).drop(possible).join(keys, on, "left_anti").select(rows.columns)
    return marked.where(~F.col(possible)).drop(possible).union(rest)
