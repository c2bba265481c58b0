"""Phonetic matching of category values to canonical names.

A raw value v is normalized (lower-cased, spaces trimmed) and given its sound
code. The rules of its field are tried in rule_order; the first rule whose
probe word's code agrees with v's code in at least min_score of the four
positions gives its target, even when a later rule would score higher. With
no rule reached the normalized text is kept, and NULL stays NULL.

Category columns hold few distinct values, so the matcher runs on the distinct
raw values of a column (a map-side-combined aggregation) and the result is
joined back. Adaptive execution broadcasts that small vocabulary when its
runtime size allows and falls back to a shuffle join when it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.phonetic import code_agreement, python_sound_code, sound_code
from cellflow.functions.text import norm
from cellflow.operators.lookups import bounded_rows

CATEGORY_FIELDS = ("country", "city", "operator", "plan_type", "device_brand")


def compile_rules(rules: DataFrame) -> dict[str, list[tuple[str | None, str, int]]]:
    """Rules per field, in rule_order, as (probe code, target, min_score)."""
    compiled: dict[str, list[tuple[int, str | None, str, int]]] = {}
    for r in bounded_rows(rules.select("field", "rule_order", "probe", "target", "min_score")):
        compiled.setdefault(r["field"], []).append(
            (r["rule_order"], python_sound_code(r["probe"]), r["target"], r["min_score"])
        )
    return {
        field: [(code, target, score) for _, code, target, score in sorted(entries, key=lambda e: e[0])]
        for field, entries in compiled.items()
    }


def canonical_expr(
    normalized: Column, code: Column, field_rules: list[tuple[str | None, str, int]], match: str = "first"
) -> Column:
    """The target of the matching rule, or the normalized text when no rule reaches its min_score.

    ``match="first"`` takes the first rule (in rule order) that reaches its
    min_score, even when a later rule scores higher; ``match="best"`` takes the
    highest-scoring qualifying rule, the earlier one on a tie.
    """
    if match not in ("first", "best"):
        raise ValueError("match must be 'first' or 'best'")
    rules = list(field_rules)
    if match == "best":
        # Try qualifying rules from the highest possible score down; within a score, in rule order.
        expanded = []
        for score in range(4, -1, -1):
            expanded += [(code_agreement(code, p) == F.lit(score)) & (F.lit(score) >= F.lit(m)) for p, _, m in rules]
        targets = [t for _ in range(4, -1, -1) for _, t, _ in rules]
        conditions = expanded
    else:
        conditions = [code_agreement(code, p) >= F.lit(m) for p, _, m in rules]
        targets = [t for _, t, _ in rules]
    expr = None
    for cond, target in zip(conditions, targets):
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    matched = normalized if expr is None else expr.otherwise(normalized)
    return F.when(normalized.isNotNull(), matched)


def vocabulary(raw: DataFrame, field: str, compiled: dict, with_counts: bool = False) -> DataFrame:
    """Distinct raw values of ``field`` with their canonical value (and row counts)."""
    if with_counts:
        distinct = raw.groupBy(F.col(field).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    else:
        distinct = raw.select(F.col(field).alias("raw_value")).distinct()
    coded = distinct.withColumn("_norm", norm(F.col("raw_value"))).withColumn("_code", sound_code(F.col("_norm")))
    canonical = canonical_expr(F.col("_norm"), F.col("_code"), compiled.get(field, []))
    return coded.withColumn("canonical", canonical).drop("_norm", "_code")


def category_vocabulary(raw: DataFrame, rules: DataFrame, fields=CATEGORY_FIELDS) -> DataFrame:
    """(field, raw_value, canonical, n_rows) for every distinct raw value of every category field.

    One pass over the feed: the five columns are unpivoted into (field, value)
    pairs and counted together, so the feed is scanned once.
    """
    compiled = compile_rules(rules)
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields])
        ).alias("p")
    ).select("p.*")
    counted = pairs.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("n_rows"))
    coded = counted.withColumn("_norm", norm(F.col("raw_value"))).withColumn("_code", sound_code(F.col("_norm")))
    canonical = None
    for f in fields:
        branch = canonical_expr(F.col("_norm"), F.col("_code"), compiled.get(f, []))
        canonical = F.when(F.col("field") == f, branch) if canonical is None else canonical.when(F.col("field") == f, branch)
    return coded.withColumn("canonical", canonical).select("field", "raw_value", "canonical", "n_rows")


def map_category(df: DataFrame, field: str, mapping: DataFrame, out_col: str | None = None) -> DataFrame:
    """Add ``out_col`` (default: replace ``field``) with the canonical value from ``mapping``.

    ``mapping`` holds (raw_value, canonical) for the field; NULL raw values find
    no partner and stay NULL.
    """
    out_col = out_col or field
    m = mapping.select(F.col("raw_value").alias("_raw"), F.col("canonical").alias("_canonical"))
    joined = df.join(m, df[field] == m["_raw"], "left")
    return joined.withColumn(out_col, F.col("_canonical")).drop("_raw", "_canonical")


def fuzzy_field(df: DataFrame, field: str, rules: DataFrame, out_col: str | None = None) -> DataFrame:
    """Match one category column against its rules (vocabulary built from ``df`` itself)."""
    compiled = compile_rules(rules)
    return map_category(df, field, vocabulary(df, field, compiled), out_col)
