"""Ranking by shared terms: many queries, long queries and rows without an id."""

import math
import random
from collections import Counter

from cellflow.llm import lexical_search
from cellflow.llm.lexical_search import rank_documents


def brute_force(docs, queries, k):
    terms = {i: lexical_search._terms(t) for i, t in docs}
    filled = [t for t in terms.values() if t]
    total, found = sum(map(len, filled)), set()
    holding = Counter(t for own in filled for t in set(own))
    for item, text in queries:
        scored = []
        for i, own in terms.items():
            score = 0
            for t in lexical_search._terms(text):
                if t in own:
                    weight = math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holding[t] + 1)))
                    damping = 12 * (75 + 25 * len(own) * len(filled) // total)
                    score += weight * (10**9 * own.count(t) // (1000 * own.count(t) + damping))
            scored.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)}
    return found


def test_equals_brute_force_in_small_blocks(spark, monkeypatch):
    """Made-up words, blocks far smaller than usual, and queries of more than 64 terms."""
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 150}"
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(3000)]
    queries = [(f"q{i}", " ".join(word() for _ in range(n))) for i, n in enumerate((1, 5, 12, 100, 300, 2, 0, 8))]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id string, text string"), k=7)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, queries, 7)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "rare term"), (1, "rare"), (1, "rare"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "rare"), (None, "rare"), (5, "term"), (6, None)], "item_id int, text string")
    found = rank_documents(docs, queries).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(found, key=lambda r: r["rank"])] == [(None, 1, 1), (None, 2, 1)]
    assert rank_documents(docs.limit(0), queries).collect() == rank_documents(docs, queries.limit(0)).collect() == []
