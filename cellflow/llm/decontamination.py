"""Benchmark items in documents, with a few edits: exact pieces first, then bit-parallel distance.

An item with at most ``k`` edits, cut into ``k + 1`` pieces, keeps one piece intact. One pass
over each text finds all intact pieces of all items at once; only around those is the edit
distance computed, for all positions of a window in one sweep of bit operations. Short items
must occur exactly and as whole words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS_PER_CHARACTER = 0.05
SHORTEST_EDITED = 24  # characters; shorter items with edits cannot be told from ordinary wording
BLOCK_CHARACTERS = 4_000_000  # benchmark text searched for in one pass

_INSIDE_WORD = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]{2}")  # scripts without spaces have no such places

MATCH_SCHEMA = "doc_id long, item_id long, edits int, end long"


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """(edits, end) of the part of ``text`` nearest to ``item``, if within ``most`` edits (Myers)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits, best = full, 0, len(item), None
    for at, c in enumerate(text):
        same = masks.get(c, 0)
        carried = ((same & up) + up ^ up | same | down) & full
        rise, fall = down | ~(carried | up) & full, up & carried
        if rise & last:
            edits += 1
        elif fall & last:
            edits -= 1
        rise, fall = rise << 1 & full, fall << 1 & full  # a match may start anywhere in the text
        same |= down
        up, down = (fall | ~(same | rise)) & full, rise & same
        if edits <= most and (best is None or edits < best[0]):
            best = edits, at + 1
    return best


def _whole_words(text: str, start: int, end: int) -> bool:
    return not any(at > 0 and _INSIDE_WORD.fullmatch(text[at - 1 : at + 1]) for at in (start, end))


class ItemIndex:
    """Pieces of benchmark items in one automaton."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, t, int(len(t) * EDITS_PER_CHARACTER) if len(t) >= SHORTEST_EDITED else 0) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, edits, end) of the best match of each item in a text."""
        text = plain(text)
        starts: dict[int, set[int]] = {}
        for last, pieces in self.automaton.iter(text):
            for n, end in pieces:
                if len(self.items[n][1]) >= SHORTEST_EDITED or _whole_words(text, last + 1 - end, last + 1):
                    starts.setdefault(n, set()).add(last + 1 - end)
        found = []
        for n, places in starts.items():
            item_id, item, edits = self.items[n]
            best, window = None, None
            for start in sorted(places):
                begin, end = max(0, start - edits), start + len(item) + edits
                if window and begin <= window[1]:  # overlapping windows are searched together
                    window = window[0], end
                    continue
                best = self._nearer(best, item, text, window, edits)
                window = begin, end
            best = self._nearer(best, item, text, window, edits)
            if best:
                found.append((item_id, *best))
        return found

    @staticmethod
    def _nearer(best, item, text, window, edits):
        if window and (match := best_match(item, text[window[0] : window[1]], edits)):
            match = match[0], window[0] + match[1]
            return min(best, match) if best else match
        return best


def _indexes(benchmark: DataFrame):
    """The benchmark in blocks of bounded size, each as a broadcast index."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARACTERS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        if rows:
            yield benchmark.sparkSession.sparkContext.broadcast([(r["item_id"], plain(r["text"])) for r in rows])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the items of ``benchmark`` (item_id, text) in all whole texts of ``docs`` (doc_id, text).

    Case and the kind of white space do not matter; up to 5 edits per 100 characters are
    allowed, none in items under ``SHORTEST_EDITED`` characters, which must also be whole words.
    Returns one row per document row and item found: doc_id, item_id, edits, end
    (where its nearest match ends in the text with single spaces). Null and empty texts hold
    no items, and items without a letter or digit are in no text. Large benchmarks are searched
    for block by block.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def matches(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items.value)
            for batch in batches:
                rows = [(d, *m) for d, t in zip(batch.column(0).to_pylist(), batch.column(1)) for m in index.search(t.as_py())]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["doc_id", "item_id", "edits", "end"])

        return run

    found = docs.sparkSession.createDataFrame([], MATCH_SCHEMA)
    for items in _indexes(benchmark):
        found = found.union(chosen.mapInArrow(matches(items), MATCH_SCHEMA))
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    at = docs.columns.index("text")

    def clean(items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items.value)
            for batch in batches:
                yield batch.filter(pa.array([not index.search(t.as_py()) for t in batch.column(at)], pa.bool_()))

        return run

    for items in _indexes(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
