"""Language of a text: nearest centroid over TF-IDF vectors of character n-grams.

Each language has several centroids, found by clustering the vectors of a bounded sample of
its labelled documents, so that different kinds of text do not blur into one. A text gets
the language of the centroid with the largest cosine, and counts as accepted if it lies no
farther away than nearly all sample documents of that language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
SAMPLE = 1000  # labelled documents per language to learn from
CENTROIDS = 4
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of 1- to 3-letter sequences, with word edges; None for a text without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return None
    codes = np.concatenate(([0], np.where(letter, codes, 0), [0])).astype(np.uint64)
    here = np.flatnonzero(codes)
    one = codes[here] * np.uint64(0x9E3779B97F4A7C15)
    two = (one ^ codes[here - 1]) * np.uint64(0xC2B2AE3D27D4EB4F)
    three = (two ^ (codes[here + 1] << np.uint64(20))) * np.uint64(0x165667B19E3779F9)
    grams = np.concatenate((one, two, three)) >> np.uint64(52)
    return np.bincount(grams.astype(np.int64), minlength=DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    nearest: np.ndarray  # smallest cosine at which a centroid's language is accepted
    idf: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """(language, cosine, accepted) per text."""
        counts = [ngram_counts(t) for t in texts]
        known = [c for c in counts if c is not None]
        if not known or not self.languages:
            return [(UNKNOWN, 0.0, False)] * len(texts)
        cosines = _vectors(np.stack(known), self.idf) @ self.centroids.T
        best = iter(zip(cosines.argmax(1), cosines.max(1).clip(0, 1)))
        return [(UNKNOWN, 0.0, False) if c is None else (self.languages[(b := next(best))[0]], float(b[1]), bool(b[1] >= self.nearest[b[0]])) for c in counts]


def _centroids(rows: pd.DataFrame, idf: np.ndarray) -> pd.DataFrame:
    """Spherical k-means over one language's sample."""
    vectors = _vectors(np.stack([np.frombuffer(c, np.int32) for c in rows.sort_values("counts")["counts"]]), idf)
    centres = vectors[:1]
    while len(centres) < min(CENTROIDS, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(15):
        own = (vectors @ centres.T).argmax(1)
        centres = np.stack([vectors[own == k].sum(0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    nearest = np.quantile((vectors @ centres.T).max(1), 0.005)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype("f4").tobytes() for c in centres], "nearest": nearest})


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), from at most ``SAMPLE`` documents per language.

    Rows without doc_id, text or lang are not learned from.
    """
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    # First within parts of a language, so that no task ranks all documents of a frequent one.
    ranked = labelled.select("doc_id", "lang").distinct().selectExpr("doc_id", "lang", "xxhash64(doc_id) as draw")
    for part in ("lang, pmod(draw, 256)", "lang"):
        ranked = ranked.selectExpr(
            "doc_id", "lang", "draw", f"row_number() over (partition by {part} order by draw, doc_id) as place"
        ).where(F.col("place") <= SAMPLE)
    chosen = F.broadcast(ranked.select("doc_id", "lang"))  # at most SAMPLE ids per language

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, c.astype(np.int32)) for lang, t in zip(batch.column(0).to_pylist(), batch.column(1)) if (c := ngram_counts(t.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1].tobytes() for f in found], pa.binary())], names=["lang", "counts"])

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, present = 0, np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for c in batch.column(1):
                present += np.frombuffer(c.as_py(), np.int32) > 0
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array([rows]), pa.array([present.tolist()], pa.list_(pa.int64()))], names=["rows", "present"])

    sample = labelled.join(chosen, ["doc_id", "lang"], "left_semi").select("lang", "text").mapInArrow(counted, "lang string, counts binary").persist()
    parts = sample.mapInArrow(occurring, "rows long, present array<long>").collect()
    rows = sum(p["rows"] for p in parts)
    idf = np.log((1 + rows) / (1 + sum((np.array(p["present"]) for p in parts), np.zeros(DIMENSIONS)))) + 0.1
    found = sample.groupBy("lang").applyInPandas(lambda g: _centroids(g, idf), "lang string, centroid binary, nearest double").orderBy("lang", "centroid").collect()
    sample.unpersist()
    centroids = np.array([np.frombuffer(r["centroid"], "f4") for r in found]).reshape(-1, DIMENSIONS)
    return LanguageModel([r["lang"] for r in found], centroids, np.array([r["nearest"] for r in found]), idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, lang_pred, score (cosine to the nearest centroid,
    0 to 1) and accepted (whether it is near enough to trust). Null texts and texts without
    letters are ``und`` with score 0, as are all texts if nothing could be learned. Repeated
    rows and rows without a doc_id are handled like others; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = model.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array([f[i] for f in found]) for i in range(3))], names=["doc_id", "lang_pred", "score", "accepted"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")
