"""Phrases whose words belong together, mined from a graph of overlapping word sequences.

Every place in a text gives one edge of a de Bruijn graph: the sequence of up to five words
that starts there, shorter only where its piece of text ends. Equal edges are counted once
for the whole corpus. The count of a shorter phrase is the flow through its node: the sum
over all edges that start with it, pieces that end there included. Where a phrase always
continues in the same way, the path through the graph has no branch, and only its longest
phrase is kept.

A frequent phrase consists of frequent pairs and triples of words, so edges are cut at rare
ones before they are counted. Pairs and triples are first counted by hash in a table of fixed
size; those that share a cell only let some rare ones through, which changes no count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.bitmaps import PAGE, bitmap_pages
from cellflow.llm.shingles import mix, word_hashes
from cellflow.llm.store import stored
from cellflow.llm.tokens import in_parts, numbered_words

LONGEST = 5  # words of a phrase
CELL_BITS = 27  # the table of frequent cells takes 16 MB at most
PART_BYTES = 4_000_000  # text handled in one go
HELD = 500_000  # counted edges that a task holds before it passes them on

# Ends of pieces become dots, tabs become spaces, A-Z become a-z.
_PIECES = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()


def _pieces(part: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[bytes], list[np.ndarray]]]:
    """Per language of (lang, text): its words in order as numbers, -1 between pieces, the words, and cells.

    The cells are those of the pair and of the triple that start at each place, -1 without one.
    """
    langs = part.column(0).to_pylist()
    texts = part.column(1).cast(pa.binary()).to_pylist()
    for lang in dict.fromkeys(langs):
        data = b".".join(t.translate(_PIECES) for t, own in zip(texts, langs) if own == lang and t)
        numbers, words = numbered_words(data.replace(b".", b" . ") + b" .")  # every piece ends with a dot
        numbers = np.where(numbers == words.index(b"."), -1, numbers)
        hashes = word_hashes(b" ".join(words))[numbers]
        salt = word_hashes(lang.encode().hex().encode() or b"-")
        cells, value, whole = [], hashes, numbers >= 0
        for size in (2, 3):
            value, whole = value[:-1] * np.uint64(3) + hashes[size - 1 :], whole[:-1] & (numbers[size - 1 :] >= 0)
            cells.append(np.where(whole, (mix(value + salt) >> np.uint64(64 - CELL_BITS)).astype(np.int64), -1))
        yield lang, numbers, words, cells


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in in_parts(batches, size=PART_BYTES):
        cells, counts = np.unique(np.concatenate([c for *_, cells in _pieces(part) for c in cells]), return_counts=True)
        real = cells >= 0
        yield pa.RecordBatch.from_arrays([pa.array(cells[real].astype(np.int32)), pa.array(counts[real].astype(np.int32))], names=["slot", "count"])


def _count_edges(frequent):
    """Count the word sequences that start at each place, up to the first rare pair or triple.

    Where no frequent pair starts, the edge is the word alone, so every occurrence of every word
    counts. An edge without words has the number of all words.
    """

    def rows(totals: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, total in totals.items():
            columns = [pa.array([lang] * len(total), pa.string()), pa.array(list(total), pa.binary()).cast(pa.string()), pa.array(list(total.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, totals = frequent.value, defaultdict(Counter)
        for part in in_parts(batches, size=PART_BYTES):
            for lang, numbers, words, cells in _pieces(part):
                joined, tripled = (np.append((c >= 0) & (bits[c >> 3] >> (c & 7) & 1).astype(bool), [False] * (len(numbers) - len(c))) for c in cells)
                places = np.flatnonzero(numbers >= 0)
                edges, goes_on = numbers[places], np.ones(len(places), bool)
                spelled = words
                for step in range(1, LONGEST):
                    at = np.minimum(places + step, len(numbers) - 1)
                    goes_on &= joined[at - 1] & (tripled[at - 2] if step > 1 else True)
                    longer, edges = np.unique(edges * (len(words) + 1) + np.where(goes_on, numbers[at] + 1, 0), return_inverse=True)
                    start, added = np.divmod(longer, len(words) + 1)
                    spelled = [spelled[s] + b" " + words[a - 1] if a else spelled[s] for s, a in zip(start.tolist(), added.tolist())]
                total = totals[lang]
                total[b""] += len(places)
                if len(places):
                    for phrase, count in zip(spelled, np.bincount(edges).tolist()):
                        total[phrase] += count
            if sum(map(len, totals.values())) > HELD:
                yield from rows(totals)
                totals.clear()
        yield from rows(totals)

    return run


def _first_words(words: Column, n: Column) -> Column:
    return F.array_join(F.slice(words, 1, n), " ")


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, a) of all phrases of one to five words that occur ``least`` times or more, and (lang, n) with all words."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    cells = docs.mapInArrow(_count_cells, "slot int, count int").groupBy("slot").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    bits = np.zeros((1 << CELL_BITS) // 8, np.uint8)
    for page in bitmap_pages(cells).collect():
        bits[page["page"] * PAGE // 8 :][: PAGE // 8] = np.frombuffer(page["bits"], np.uint8)

    frequent = docs.sparkSession.sparkContext.broadcast(bits)
    edges = stored(docs.mapInArrow(_count_edges(frequent), "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count")), "edges")
    words = F.split("phrase", " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: _first_words(words, n))
    flow = edges.where("phrase <> ''").select("lang", F.explode(starts).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.sum("count").alias("a"))
    return stored(flow.where(F.col("a") >= least), "phrases"), edges.where("phrase = ''").select("lang", F.col("count").alias("n"))


def _compacted(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more that are in no longer phrase with the same count.

    If a longer phrase has the same count, so have all phrases between the two. Hence
    looking one word further to either side is enough.
    """
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    inner = F.array(_first_words(words, size - 1), F.array_join(F.slice(words, 2, size - 1), " "))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").distinct()
    return phrases.where(size > 1).join(longer, ["lang", "phrase", "a"], "left_anti")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words per language that stand together most above chance.

    Takes ``text`` and ``lang`` (null: ``und``); other columns are ignored. A-Z count as a-z;
    phrases stay within pieces between ``. , ; : ! ?`` and line breaks and occur at least
    ``least`` times. A phrase is cut where its two parts, with counts l and r, explain it
    best; its score is 1000 * a * n / (l * r), rounded down, for a occurrences among n words.

    Returns lang, rank, phrase, a, l, r, n and score, ties by falling a and then by phrase.
    Null and empty texts hold no words. Repeated rows count each time. Without frequent
    phrases there are no rows.
    """
    phrases, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    cuts = _compacted(phrases).select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select("*", _first_words(words, F.col("cut")).alias("first"), F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ").alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cuts = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(F.broadcast(totals), "lang")

    exact = {c: f"cast({c} as decimal(16, 0))" for c in "alrn"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
