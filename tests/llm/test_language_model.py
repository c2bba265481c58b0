"""Language-model scores against directly counted values and held-out text."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellflow.llm import language_model
from cellflow.llm.language_model import _seat, score_texts

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 1"


@pytest.mark.parametrize("size, bucket", [(100_000, 5_000), (16_000_000, 2_000_000)])
def test_base_scores_equal_direct_counts(spark, tiny, monkeypatch, size, bucket):
    """However the texts are cut into parts, and however many buckets their words meet in."""
    monkeypatch.setattr(language_model, "BUCKET", bucket)
    monkeypatch.setattr(language_model._read_parts, "__defaults__", (size,))
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(None, "The the\tTHE"), (-1, None), (-2, ""), (-2, ""), (-3, "q" * 100_000)], "doc_id long, text string")
    )
    texts = docs.withColumn("held_out", F.coalesce(F.expr(HELD_OUT), F.lit(False))).collect()
    words = [(r, (r.text or "").encode().lower().split() + [None]) for r in texts]
    counts = Counter(w for r, ws in words if not r.held_out for w in ws)
    total = sum(counts.values())
    want = sorted(
        (str(r.doc_id), r.held_out, len(ws), sum(w in counts for w in ws), total, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws))
        for r, ws in words
    )
    got = score_texts(docs.withColumn("score", F.lit("clash")), HELD_OUT).collect()
    rows = sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [r[:5] for r in rows] == [r[:5] for r in want]
    assert np.allclose([r[5] for r in rows], [r[5] for r in want], rtol=1e-9)
    seen = [r for r in got if not r.held_out]
    assert sum(r.score for r in seen) > sum(r.base_score for r in seen)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_held_out_texts_are_likelier_than_under_word_counts(spark, data_root):
    """Even though the counted base spends nothing on spelling unseen words."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = score_texts(docs, HELD_OUT).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_every_word_has_its_own_followers(spark):
    """Made-up words: each of 600 names is always followed by its own colour."""
    rows = [(i * 5, f"name{i % 600} colour{i % 600}") for i in range(3000)] + [(-1, "name7 colour7"), (-2, "name7 colour8")]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 0").where("held_out").collect()}
    assert scores[-1] > scores[-2] + 2


def test_spelling_probabilities_sum_to_one(spark):
    words = spark.createDataFrame([(bytearray(b"the"), 3), (bytearray(b"then"), 1), (bytearray(b"\xc3\xa9t\xc3\xa9"), 2)], "word binary, tables long")
    p = None
    for own, back in language_model._spelling_model(words):
        p = own if p is None else own + back[:, None] * np.tile(p, (len(own) // max(1, len(p)) if p.ndim > 1 else 1, 1))
    assert np.allclose(p.sum(axis=1), 1, atol=1e-4)


def test_table_counts_follow_the_restaurant_process():
    """The mean number of tables equals the one of customers seated one at a time."""
    rng = np.random.default_rng(1)
    drawn = _seat(np.full(4000, 20), np.full(4000, 0.8), 0.5, rng).mean()
    one_by_one = []
    for _ in range(4000):
        tables = 1
        for seated in range(1, 20):
            tables += rng.random() < 0.8 / (0.8 + seated - 0.5 * tables)
        one_by_one.append(tables)
    assert abs(drawn - np.mean(one_by_one)) < 0.1


def test_no_training_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, "true").first()
    assert (row.n_known, row.train_tokens) == (0, 0) and math.isfinite(row.score)
    assert score_texts(docs.limit(0), HELD_OUT).count() == 0


def test_texts_stay_in_place_when_they_get_their_answers(spark):
    """Only the answers are exchanged, not the stored texts."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # small answers would otherwise be broadcast
    try:
        scored = score_texts(spark.createDataFrame([(i, f"a b{i}") for i in range(20)], "doc_id long, text string"), HELD_OUT)
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert scored.count() == 20
    finally:
        spark.conf.set(limit, before)
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "tokens#" in line)
    depth, above = len(lines[scan]), []
    for line in reversed(lines[: scan + 1]):  # the steps that the stored texts pass through
        at = len(line) - len(line.lstrip(" :+-"))
        if at < depth:
            depth = at
            above.append(line.strip(" :+-").split(" ")[0])
    assert "SortMergeJoin" in above and "Exchange" not in above
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("parts_")]
