"""Toxic documents: misspelled lexicon terms found by automata, weighed by their context.

The lexicon is learned from labelled documents: words that come up in many independent
places of toxic texts and hardly ever in clean ones. Words of a text are matched with it by
walking the lexicon's trie together with the word's Levenshtein automaton, so spellings with
a few errors count as well, also with digits or symbols in place of letters. Quotation marks and reporting verbs around a match speak for a
quotation, words of address for abuse.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.shingles import mix, power_tables
from cellflow.llm.store import stored

THRESHOLD = 0.7
COMMON = 20_000  # a word in one of so many clean documents is common enough to crowd a term
MIN_PLACES = 4
SAMPLE = 50_000  # labelled documents of each kind from which terms are learned
CROWDED = 3  # common words near a term from which on only its exact spelling counts
LONGEST = 200  # letters of a term up to which misspellings are looked for
WINDOW = 6  # words on either side that count as context
REPORTING = frozenset("said says say called calls word words term quote quoted wrote dit disait mot sagte nannte wort dijo llamó palabra".split())
ADDRESS = frozenset("you your youre yourself du dein dich ihr tu tes ton vous votre tú tus eres usted".split())
QUOTES = "\"“”„«»‚‘"

POWERS, INVERSE_POWERS = power_tables(LONGEST + 4)

EDGES = QUOTES + ".,;:!?…()[]{}<>'`´’-–—/\\|"

_WORD = re.compile(r"[^\W\d_]+")
_CHUNK = re.compile(r"\S+")
_SHORT_WORDS = r"[\x{2E80}-\x{9FFF}\x{AC00}-\x{D7AF}\x{20000}-\x{3FFFF}]"  # scripts that write words in one or two characters
_cached = 300_000


def edits_allowed(length: int) -> int:
    return 0 if length < 5 else 1 if length < 9 else 2


def _mixed_words(text: str) -> set[str]:
    """The words of a text that hold digits or symbols besides letters."""
    inner = {c.strip(EDGES) for c in set(text.split()) if not c.isalpha()}
    return {w for w in inner if not w.isalpha() and _WORD.search(w)}


def _shortened(word: str, errors: int) -> set[str]:
    """The word with up to ``errors`` letters left out."""
    found = last = {word}
    for _ in range(errors):
        last = {w[:i] + w[i + 1 :] for w in last for i in range(len(w))}
        found = found | last
    return found


class _Screen:
    """Tells for many words at once which ones could be near a term.

    Near words are alike once a few letters are left out of each. All ways to leave letters
    out are hashed together, from running sums over the letters. Equal hashes of different
    letters only let a word through that is then compared in full.
    """

    def __init__(self, shortened: set[str]):
        self.seen = np.zeros(1 << 24, bool)
        for _, sums in self._running(shortened):
            self.seen[self._place(sums[:, -1])] = True

    @staticmethod
    def _place(sums: np.ndarray) -> np.ndarray:
        return mix(sums) >> np.uint64(40)

    @staticmethod
    def _running(words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for n, alike in by_length.items():
            letters = np.array(alike, f"<U{max(1, n)}").view(np.uint32).reshape(len(alike), -1)[:, :n]
            values = mix(letters.astype(np.uint64) + np.uint64(1)) * POWERS[:n]
            yield alike, np.concatenate([np.zeros((len(alike), 1), np.uint64), np.cumsum(values, axis=1, dtype=np.uint64)], axis=1)

    def impossible(self, words: Iterable[str]) -> Iterator[str]:
        for alike, sums in self._running(words):
            n, once, twice = sums.shape[1] - 1, INVERSE_POWERS[1], INVERSE_POWERS[2]
            errors, near = edits_allowed(n), self.seen[self._place(sums[:, n])]
            for i in range(n if errors else 0):
                near |= self.seen[self._place(sums[:, i] + (sums[:, n] - sums[:, i + 1]) * once)]
                for j in range(i + 1, n if errors > 1 else 0):
                    left = sums[:, i] + (sums[:, j] - sums[:, i + 1]) * once + (sums[:, n] - sums[:, j + 1]) * twice
                    near |= self.seen[self._place(left)]
            yield from (word for word, may in zip(alike, near.tolist()) if not may)


class Lexicon:
    """Terms in a trie, matched through the Levenshtein automaton of a word.

    Two errors are allowed in words of nine letters or more, one from five letters on. Words
    in ``ordinary`` and misspellings of the terms in ``exact`` do not match.
    """

    def __init__(self, terms: dict[str, float], ordinary: frozenset[str] = frozenset(), exact: frozenset[str] = frozenset()):
        self.terms, self.ordinary, self.exact = terms, ordinary, exact
        self._shortened: set[str] | None = None
        self._screen: _Screen | None = None
        self._misspelled = [t for t in terms if len(t) <= LONGEST]
        self._longest = max(map(len, self._misspelled), default=0) + 2  # longer words have more errors than allowed
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self._known: dict[str, tuple[float, str, int] | None] = {}

    def within(self, word: str, errors: int) -> list[tuple[int, str]]:
        """(distance, term) of all terms within ``errors`` insertions, deletions and substitutions.

        State ``e`` of the automaton is the set of word positions reached with ``e`` errors,
        held as bits.
        """
        masks: dict[str, int] = {}
        for i, letter in enumerate(word):
            masks[letter] = masks.get(letter, 0) | 1 << i
        end, full = 1 << len(word), (2 << len(word)) - 1
        start = [1]
        for _ in range(errors):
            start.append(start[-1] | start[-1] << 1 & full)
        found, stack = [], [(self.root, start)]
        while stack:
            node, states = stack.pop()
            for letter, below in node.items():
                if not letter:
                    distance = next((e for e, s in enumerate(states) if s & end), None)
                    if distance is not None:
                        found.append((distance, below))
                    continue
                mask = masks.get(letter, 0)
                following, before = [], 0
                for e, state in enumerate(states):
                    now = (state & mask) << 1
                    if e:
                        last = states[e - 1]
                        now |= last | last << 1 & full | before << 1 & full
                    following.append(now)
                    before = now
                if before:
                    stack.append((below, following))
        return found

    def match(self, word: str) -> tuple[float, str, int] | None:
        """(weight, term, distance) of the best term for a lower-case word."""
        if word in self.terms:
            return self.terms[word], word, 0
        errors = edits_allowed(len(word))
        if not errors or len(word) > self._longest or word in self.ordinary:
            return None
        if word not in self._known:
            if len(self._known) > _cached:
                self._known.clear()
            near = self.within(word, errors) if self._may_be_near(word, errors) else []
            self._known[word] = max(((self.terms[t] * 0.92**d, t, d) for d, t in near if t not in self.exact), default=None)
        return self._known[word]

    def prepare(self, words: set[str]) -> None:
        """Remember which of many words no term is near, so that ``match`` need not compare them."""
        if len(self._known) > _cached:
            self._known.clear()
        new = [w for w in words if w not in self._known and 5 <= len(w) <= self._longest]
        if new and self.terms:
            self._screen = self._screen or _Screen(self._all_shortened())
            self._known.update(dict.fromkeys(self._screen.impossible(new)))

    def _all_shortened(self) -> set[str]:
        if self._shortened is None:
            self._shortened = {s for t in self._misspelled for s in _shortened(t, edits_allowed(len(t) + 2))}
        return self._shortened

    def _may_be_near(self, word: str, errors: int) -> bool:
        """False only if no term is within ``errors``: near words are alike once as many letters are left out of each."""
        return not self._all_shortened().isdisjoint(_shortened(word, errors))


def _quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks stand close around the match, on both sides."""
    return any(c in QUOTES for c in text[max(0, start - 40) : start]) and any(c in QUOTES for c in text[end : end + 40])


def toxicity(text: str | None, lexicon: Lexicon) -> tuple[float, list[str]]:
    """(score from 0 to 1, matched words) of one text."""
    text = (text or "").lower()
    return _scored(text, _WORD.findall(text), _mixed_words(text), lexicon)


def toxicities(texts: Iterable[str | None], lexicon: Lexicon) -> Iterator[tuple[float, list[str]]]:
    """``toxicity`` of many texts; their words are compared with the lexicon together."""
    texts = iter(texts)
    while some := list(islice(texts, 50)):
        read = [(t, _WORD.findall(t), _mixed_words(t)) for t in ((t or "").lower() for t in some)]
        lexicon.prepare({w for _, words, mixed in read for w in (*words, *mixed)})
        yield from (_scored(*r, lexicon) for r in read)


def _scored(text: str, words: list[str], mixed: set[str], lexicon: Lexicon) -> tuple[float, list[str]]:
    mixed = {w for w in mixed if lexicon.match(w)}
    hits = {w: m for w in {*words, *mixed} if (m := lexicon.match(w))}
    if not hits:
        return 0.0, []
    clean = 1.0
    spans = [m.span() for m in _WORD.finditer(text)]
    found = [(i, i + 1, word, spans[i]) for i, word in enumerate(words) if word in hits]
    if mixed:
        alone = {i for i, *_ in found}
        for chunk in _CHUNK.finditer(text):
            word = chunk.group().strip(EDGES)
            if word in mixed:
                first, after = (bisect_left(spans, (at, 0)) for at in chunk.span())
                if alone.isdisjoint(range(first, after)):
                    start = chunk.start() + chunk.group().index(word)
                    found.append((first, after, word, (start, start + len(word))))
    for first, after, word, span in found:
        weight = hits[word][0]
        around = words[max(0, first - WINDOW) : first] + words[after : after + WINDOW]
        address = not ADDRESS.isdisjoint(around)
        if _quoted(text, *span) or (not REPORTING.isdisjoint(around) and not address):
            weight *= 0.3
        elif address:
            weight = 1 - (1 - weight) * 0.5
        clean *= 1 - weight
        if clean < 1e-12:
            break
    return 1 - clean, sorted({word for _, _, word, _ in found})


def _toxic_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a toxic text with the word before its first use: copies of a text share both."""
    for batch in batches:
        rows = set()
        for text in batch.column(0):
            before, seen = "", set()
            for word in _WORD.findall((text.as_py() or "").lower()):
                if word not in seen:
                    seen.add(word)
                    rows.add((word, before))
                before = word
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["word", "before"])


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents that hold each word."""

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "documents"])

    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            text = (text.as_py() or "").lower()
            counts.update({*_WORD.findall(text), *_mixed_words(text)})
            if len(counts) > _cached:
                yield counted(counts)
                counts.clear()
    yield counted(counts)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Learn terms from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    A term occurs after at least ``MIN_PLACES`` different words in toxic texts, too often to
    be chance at the share of toxic texts, and at most rarely in clean texts. Words of clean
    texts that differ from a term by a few letters are ordinary words. All words are counted
    and compared in Spark; only terms and the ordinary words near them reach the driver.

    At most ``sample`` toxic and ``sample`` clean documents are learned from, chosen by the
    hash of their doc_id, so that their labels can be sent to every task at any size.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = stored(labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), "labels")
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    labels = stored(chosen[0].union(chosen[1]), "labels")
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    shares = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    toxic, clean = shares.get(1, 0), shares.get(0, 0)
    if not toxic:
        return Lexicon({})
    least = max(MIN_PLACES, math.ceil(math.log(1e-6) / math.log(min(0.5, toxic / (toxic + clean)))))
    places = labelled.where("toxic = 1").select("text").mapInArrow(_toxic_places, "word string, before string").distinct().groupBy("word").agg(F.count("*").alias("places"))
    documents = labelled.where("toxic = 0").select("text").mapInArrow(_word_documents, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    words = places.join(documents, "word", "full").na.fill(0, ["places", "documents"])
    n = F.col("places") + 0.5
    words = stored(words.withColumn("share", n / (n + F.col("documents") * (toxic / max(1, clean) * 4) + 0.5)), "words")
    chosen = words.where((F.col("places") >= least) & ((F.length("word") > 2) | F.col("word").rlike(_SHORT_WORDS)) & (F.col("share") >= 0.8))
    terms = {r["word"]: min(0.97, r["share"]) for r in chosen.select("word", "share").collect()}
    lexicon = Lexicon(terms)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([w not in terms and lexicon.match(w) is not None for w in batch.column(0).to_pylist()], pa.bool_()))

    rest = words.where("documents > 0 and share < 0.8").select("word", "documents")
    ordinary = {r["word"]: r["documents"] for r in rest.mapInArrow(near, rest.schema).collect()}
    common = [w for w, documents in ordinary.items() if documents * COMMON >= clean]
    neighbours = Counter(t for w in common for _, t in lexicon.within(w, edits_allowed(len(w))))
    return Lexicon(terms, frozenset(ordinary), frozenset(t for t, n in neighbours.items() if n >= CROWDED))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add score (0 to 1), predicted (1 from ``THRESHOLD`` on) and matches to doc_id of every row of ``docs``.

    Null and empty texts score 0, as do all texts if the lexicon is empty. Repeated rows and
    rows without a doc_id are scored like others; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = list(toxicities((t.as_py() for t in batch.column(1)), lexicon))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in scored], pa.float64()), pa.array([int(s >= THRESHOLD) for s, _ in scored], pa.int32()), pa.array([m for _, m in scored], pa.list_(pa.string()))],
                names=["doc_id", "score", "predicted", "matches"],
            )

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, "doc_id long, score double, predicted int, matches array<string>")


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``THRESHOLD``, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score < THRESHOLD for score, _ in toxicities((t.as_py() for t in batch.column(at)), lexicon)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
