"""The best documents for each of a set of query texts, by shared terms.

Each document is kept as the query terms that it holds and how often. For one query, the
documents are grouped by which of its terms they hold, written as the bits of a mask. The
terms of a mask bound the score of all documents behind it, so masks are taken from the
highest bound down, and the search ends as soon as no remaining mask can reach the best
documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.store import stored
from cellflow.llm.tokens import in_parts, numbered_words

QUERIES = 256  # searched together in one pass over the documents' terms
DOCUMENTS = 1024  # compared in one go

# Bytes of letters, digits and everything beyond ASCII stay, A-Z as a-z; all others separate terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def _postings(vocabulary):
    """Count the terms of each text, and how often it holds each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = vocabulary.value
        for part in in_parts(batches):
            texts = (t.translate(_TERM_BYTES) if t else b"" for t in part.column(1).cast(pa.binary()).to_pylist())
            numbers, words = numbered_words(b" . ".join([b"", *texts]))  # a dot is in no term, so it marks where a text starts
            own = np.fromiter((-2 if w == b"." else index.get(w, -1) for w in words), np.int64, len(words))[numbers]
            owner = np.cumsum(own == -2) - 1
            n = np.bincount(owner[own != -2], minlength=part.num_rows)
            known = own >= 0
            cells, times = np.unique(owner[known] * len(index) + own[known], return_counts=True)
            rows, terms = np.divmod(cells, max(1, len(index)))
            ends = np.append(0, np.cumsum(np.bincount(rows, minlength=part.num_rows))).astype(np.int32)
            lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (terms, times))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n.astype(np.int64)), *lists], names=["doc_id", "n_terms", "terms", "times"])

    return run


class _Query:
    """One query's distinct terms, their weights, and its best documents so far."""

    def __init__(self, number: int, terms: np.ndarray, weights: np.ndarray):
        self.number, self.terms, self.weights = number, terms, weights
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def search(self, times: np.ndarray, most: np.ndarray, ids: np.ndarray, damping: np.ndarray, k: int) -> None:
        """Compare with documents given by the times they hold each term (terms x documents)."""
        times, most = times[self.terms], most[self.terms]
        bits = np.packbits(times > 0, axis=0)
        bits = np.ascontiguousarray(np.pad(bits, ((0, -len(bits) % 8), (0, 0))).T).view(np.uint64)
        masks, first, group = np.unique(bits if bits.shape[1] > 1 else bits[:, 0], axis=0, return_index=True, return_inverse=True)
        bounds = (times[:, first] > 0).T @ (self.weights * (1_000_000_000 * most // (1000 * most + damping.min())))
        bounds = bounds[group.ravel()]
        order, at, size = np.argsort(-bounds, kind="stable"), 0, 2 * k
        while at < len(order) and bounds[order[at]] >= (self.scores[-1] if len(self.scores) == k else 1):
            rows = order[at : at + size]
            held = times[:, rows]
            scores = self.weights @ (1_000_000_000 * held // np.maximum(1, 1000 * held + damping[rows]))
            scores, found = np.append(self.scores, scores), np.append(self.ids, ids[rows])
            best = np.lexsort((found, -scores))[:k]
            best = best[scores[best] > 0]
            self.scores, self.ids = scores[best], found[best]
            at, size = at + size, size * 2


def _best_documents(queries, documents: int, terms: int, k: int):
    """The k best documents of a task for each query, found mask by mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_Query(*q) for q in queries.value]
        vocabulary = np.unique(np.concatenate([q.terms for q in found]))
        for q in found:
            q.terms = np.searchsorted(vocabulary, q.terms)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS):
                batch = whole.slice(at, DOCUMENTS)
                sizes = np.diff(batch.column(2).offsets.to_numpy())
                held, owner = batch.column(2).flatten().to_numpy(), np.repeat(np.arange(batch.num_rows), sizes)
                place = np.minimum(np.searchsorted(vocabulary, held), len(vocabulary) - 1)
                ours = vocabulary[place] == held
                times = np.zeros((len(vocabulary), batch.num_rows), np.int64)
                times[place[ours], owner[ours]] = batch.column(3).flatten().to_numpy()[ours]
                damping = 12 * (75 + 25 * batch.column(1).to_numpy() * documents // terms)
                ids, most = batch.column(0).to_numpy(), times.max(axis=1)
                for q in found:
                    q.search(times, most, ids, damping, k)
        columns = [np.repeat([q.number for q in found], [len(q.ids) for q in found]).astype(np.int64), *(np.concatenate([getattr(q, c) for q in found]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. A term's
    share in a score grows with its rarity and, ever more slowly, with its occurrences in the
    document, and shrinks with the document's length. Returns item_id, rank (from 1), doc_id
    and score (above 0), equal scores by ascending doc_id. Other columns are ignored.

    The queries and their terms are held by every task, in blocks of ``QUERIES``; the documents
    never are. Null and empty texts match nothing. Repeated documents are ranked one by one;
    those without a doc_id are counted but cannot be found. Repeated queries count once, and
    queries that share only their item_id are ranked separately. Without documents or queries
    there are no rows.
    """
    spark = docs.sparkSession
    asked = [(r["item_id"], Counter(_terms(r["text"]))) for r in queries.select("item_id", "text").distinct().collect()]
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in asked for t in terms}))}
    kind = queries.schema["item_id"].dataType.simpleString()
    postings = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _postings(spark.sparkContext.broadcast(vocabulary)), "doc_id long, n_terms long, terms array<int>, times array<int>"
        ),
        "postings",
    )
    documents, terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per query term

    found = spark.createDataFrame([], "query long, doc_id long, score long")
    ranked = [(i, q) for i, (_, q) in enumerate(asked) if documents and any(vocabulary[t] in holding for t in q)]
    for at in range(0, len(ranked), QUERIES):
        block = []
        for number, query in ranked[at : at + QUERIES]:
            own = [(vocabulary[t], times) for t, times in query.items() if vocabulary[t] in holding]
            weights = [times * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) for t, times in own]
            block.append((number, np.array([t for t, _ in own], np.int64), np.array(weights, np.int64)))
        search = _best_documents(spark.sparkContext.broadcast(block), documents, terms, k)
        found = found.union(postings.where("doc_id is not null").mapInArrow(search, found.schema))

    order = (F.desc("score"), F.asc("doc_id"))
    part = Window.partitionBy("query", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)], f"query long, item_id {kind}")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
