"""Vector search against brute force."""

import numpy as np

from cellflow.llm import vector_search
from cellflow.llm.vector_search import nearest_vectors


def brute_force(rows, queries, k):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], float)
    want = {}
    for q in np.flatnonzero(queries(ids)):
        scores = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        want[ids[q]] = [(ids[i], scores[i]) for i in order]
    return want


def test_recall_on_stored_vectors(spark, data_root, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 1500)
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    want = brute_force([(r.vec_id, r.embedding) for r in vectors.collect()], lambda ids: ids % 20 == 0, 20)
    got = {}
    for r in nearest_vectors(vectors, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9


def test_ties_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (5, [0.0, -1.0]), (6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]), (9, [inf, 1.0]), (10, [None, 1.0]), (11, [1.0]), (None, [1.0, 1.0]), (20, [0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = [tuple(r) for r in nearest_vectors(vectors, "vec_id % 20 = 0").orderBy("rank").collect()]
    assert got == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 5, 0.0)]
    assert nearest_vectors(vectors.limit(0), "vec_id % 20 = 0").count() == 0
