"""Turning the small rule tables into column expressions.

The rule tables (category rules, status synonyms, city-to-country pairs, score
bands) are configuration: a few dozen rows fixed by the business, not data that
grows with the feed. They are read once with a hard size limit and compiled
into literal expressions, so that applying them costs no join and no shuffle
and stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on rows read from any rule table; a larger table is a data error.
MAX_RULE_ROWS = 10_000


def bounded_rows(df: DataFrame, max_rows: int = MAX_RULE_ROWS) -> list:
    """Collect a configuration table, refusing one larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"rule table has more than {max_rows} rows; it is not configuration")
    return rows


def literal_map(pairs: list[tuple[str, str]]) -> Column:
    """A map literal from (key, value) pairs; the first pair wins on a repeated key."""
    seen: dict[str, str] = {}
    for key, value in pairs:
        if key is not None and key not in seen:
            seen[key] = value
    if not seen:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in seen.items() for x in kv])


def lookup(c: Column, pairs: list[tuple[str, str]]) -> Column:
    """Value for ``c`` in the pairs, NULL when absent."""
    return F.try_element_at(literal_map(pairs), c)


def band_label(value: Column, bands: DataFrame, band_set: str) -> Column:
    """Label of the first band (by band_order) whose exclusive upper bound exceeds ``value``.

    The band with a NULL bound takes every other value, NULL included.
    """
    rows = sorted(
        (r for r in bounded_rows(bands.where(F.col("band_set") == band_set)) ),
        key=lambda r: r["band_order"],
    )
    if not rows:
        raise ValueError(f"no bands named {band_set!r}")
    expr = None
    fallback = F.lit(None).cast("string")
    for r in rows:
        if r["upper_bound"] is None:
            fallback = F.lit(r["label"])
            break
        cond = value < F.lit(r["upper_bound"])
        expr = F.when(cond, F.lit(r["label"])) if expr is None else expr.when(cond, F.lit(r["label"]))
    return fallback if expr is None else expr.otherwise(fallback)


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))
