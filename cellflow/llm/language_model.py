"""Text probabilities under a hierarchical Pitman-Yor model, with a smoothed unigram score beside it.

A word's context is the word before it. Each context is a restaurant that seats the words
following it at tables, and each table is a customer of the restaurant that all contexts
share. A table there draws its word by spelling it byte by byte, again in restaurants named by
the preceding bytes, whose parents are shared by all contexts with the same nearer bytes.
Seatings are drawn by Gibbs sampling, level by level, and the predictive probabilities are
averaged over the draws.

Texts are read in parts of bounded size, whose words are numbered once. Parts and the counts
of the whole corpus meet in buckets of hashes: a part asks for all its distinct words or pairs
of words, packed into one row per bucket, and gets its answers in the same order. However
frequent a word is, each part asks for it once. Pairs and words are told apart by 64-bit
hashes. Once a bucket has numbered its words, parts name them by the steps from one number to
the next, which take about a byte each. The parts stay where they are stored; only questions
and answers move. Only the spelling model, of fixed size, and a few sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.shingles import mix, word_hashes
from cellflow.llm.store import stored, stored_by
from cellflow.llm.tokens import in_parts

ORDER = 3  # bytes of context; each counts by its low five bits, which tell letters apart
WORD_DISCOUNT, SPELLING_DISCOUNT, STRENGTH = 0.7, 0.5, 1.0
SWEEPS, BURN_IN = 10, 4
WORD_DRAWS = 3
END = b"\n"  # cannot occur in a word
PART_BYTES = 4_000_000  # text of a part; a longer text is a part of its own
BUCKET = 2_000_000  # words or pairs that meet in one go


@dataclass
class _Tokens:
    """The tokens of several texts in order, each text with its end."""

    words: pa.Array  # distinct, as bytes
    word: np.ndarray  # of each token, as its place in ``words``


def _tokenized(texts: pa.Array) -> _Tokens:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string()).fill_null("")))
    encoded = split.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.binary())
    word, text = encoded.indices.to_numpy().astype(np.int64), pc.list_parent_indices(split).to_numpy()
    blank = pc.index(words, pa.scalar(b"", pa.binary())).as_py()
    if blank >= 0:  # white space at the edges of a text
        word, text = word[word != blank], text[word != blank]
        word -= word > blank
        words = pa.concat_arrays([words[:blank], words[blank + 1 :]])
    every = np.arange(len(texts))
    ends = np.searchsorted(text, every, "right")
    word, text = np.insert(word, ends, len(words)), np.insert(text, ends, every)
    return _Tokens(pa.concat_arrays([words, pa.array([END], pa.binary())]), word)


def _pack(**columns) -> bytes:
    """Columns of equal length in one compressed value."""
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(values: Iterable[bytes]) -> pa.Table:
    """The columns of one or more packed values, one below the other."""
    return pa.concat_tables(pa.ipc.open_stream(v).read_all() for v in values)


def _unpack_asked(rows: pa.Table) -> tuple[pa.Table, list[int]]:
    """All that parts ask or say in a bucket, and where each part's share ends."""
    shares = [_unpack([a.as_py()]) for a in rows.column("asked")]
    return pa.concat_tables(shares), np.cumsum([len(s) for s in shares]).tolist()


def _hashes(words: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One 64-bit hash per word; that of the end is 0."""
    real = pc.not_equal(words, pa.scalar(END, pa.binary()))
    hashes = np.zeros(len(words), np.uint64)
    found = words.filter(real).cast(pa.large_binary())
    chunks = found.chunks if isinstance(found, pa.ChunkedArray) else [found]
    space = pa.scalar(b" ", pa.large_binary())
    joined = [pc.binary_join(pa.LargeListArray.from_arrays(pa.array([0, len(c)], pa.int64()), c), space)[0].as_py() for c in chunks]
    hashes[np.asarray(real)] = np.concatenate([np.empty(0, np.uint64), *map(word_hashes, joined)])
    return hashes


def _columns(table: pa.Table, names: Iterable[str]) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _read_parts(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of each part of the texts by rising hash."""
    part = TaskContext.get().partitionId() << 33
    for texts in in_parts(batches, size=size):
        tokens = _tokenized(texts.column(1))
        hashes = _hashes(tokens.words)
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        row = {
            "part": part,
            "n_words": len(order),
            "n_tokens": len(tokens.word),
            "docs": _pack(doc_id=texts.column(0), held_out=texts.column(2)),
            "tokens": _pack(word=place[tokens.word]),
            "words": _pack(word=tokens.words.take(pa.array(order))),
        }
        yield pa.RecordBatch.from_pylist([row])
        part += 1


class _Part:
    """A part of the texts: its tokens, its distinct pairs of words in the order of their hashes, and what it was told."""

    def __init__(self, row: dict):
        self.id, n = row["part"], row["n_words"]
        docs, self.words = _unpack([row["docs"]]), _unpack([row["words"]]).column("word").combine_chunks()
        self.hashes, self.doc_id = _hashes(self.words), docs.column("doc_id")
        self.held_out = docs.column("held_out").to_numpy().astype(bool)
        self.word = _unpack([row["tokens"]]).column("word").to_numpy().astype(np.int64)
        ends = self.word == self.word[-1]
        self.text = np.cumsum(ends) - ends
        cells, self.pair = np.unique(np.append(self.word[-1], self.word[:-1]) * n + self.word, return_inverse=True)
        before, word = np.divmod(cells, n)
        keys = mix(self.hashes[before] * np.uint64(3) + self.hashes[word])
        order = np.argsort(keys)
        self.keys, self.before, self.after = keys[order], before[order], word[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.pair = place[self.pair]  # of each token
        for told in ("pairs_told", "words_told"):
            if told in row:
                setattr(self, told, _unpack(r["told"] for r in row[told]))

    def per_word(self, places: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        return np.bincount(places, amounts, len(self.words)).astype(float)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Part]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield _Part(batch.slice(i, 1).to_pylist()[0])


def _each_part(work: Callable[[_Part], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to one part after the other; each is let go before the next is unpacked."""
    return lambda batches: map(work, _parts(batches))


def _dealt(part: int, buckets: int, hashes: np.ndarray, **columns) -> pa.RecordBatch:
    """One row for each bucket of sorted hashes, with the packed columns."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    asked = [_pack(**{k: c[a:b] for k, c in columns.items()}) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(hashes)])]
    return pa.RecordBatch.from_arrays([pa.array([part] * len(starts), pa.int64()), pa.array(bucket[starts]), pa.array(asked, pa.binary())], names=["part", "bucket", "asked"])


ASKED, TOLD = "part long, bucket long, asked binary", "part long, bucket long, told binary"


def _answers(asked: pa.Table, ends: list[int], **columns: np.ndarray) -> dict[str, pa.Array]:
    """Cut columns for all that was asked in a bucket into one packed answer for each part."""
    told = [_pack(**{k: c[a:b] for k, c in columns.items()}) for a, b in zip([0, *ends], ends)]
    return {"part": asked.column("part"), "bucket": asked.column("bucket"), "told": pa.array(told, pa.binary())}


def _told(parts: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Add all answers to each part, in the order of the buckets."""
    return parts.join(answers.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("bucket", "told"))).alias(name)), "part")


def _count_pairs(asked: pa.Table) -> pa.Table:
    """Tell each part how often its pairs occur in all training texts, and name one part for each pair that speaks for it."""
    pairs, ends = _unpack_asked(asked)
    hashes, counts = _columns(pairs, ("hash", "count"))
    _, first, where = np.unique(hashes, return_index=True, return_inverse=True)
    totals = np.bincount(where, counts).astype(np.int64)
    own = np.zeros(len(hashes), bool)
    own[first] = True
    answers = _answers(asked, ends, total=totals[where], own=own)
    n = len(asked)
    once, twice = ([int((totals == k).sum())] + [0] * (n - 1) for k in (1, 2))
    return pa.table(answers | {"once": pa.array(once, pa.int64()), "twice": pa.array(twice, pa.int64())})


class _Spelling:
    """Words laid out as bytes: the context and value of each byte, and where words end."""

    def __init__(self, words: list[bytes]):
        pad = b" " * ORDER
        data = np.frombuffer(pad + b"".join([w + pad for w in words]), np.uint8)
        space = data == 32
        at = np.flatnonzero(~space | np.append(False, ~space[:-1]))
        self.values = data[at].astype(np.int64)
        self.contexts = sum((data[at - i].astype(np.int64) & 31) << (5 * (i - 1)) for i in range(1, ORDER + 1))
        self.starts = np.append(0, np.flatnonzero(self.values == 32)[:-1] + 1) if len(words) else np.empty(0, int)

    def log10(self, model: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        if not len(self.starts):
            return np.empty(0)
        p = model[0][0][self.values]
        for level, (own, back) in enumerate(model[1:], 1):
            context = self.contexts & (32**level - 1)
            p = own[context, self.values] + back[context] * p
        return np.add.reduceat(np.log10(p), self.starts)


def _seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator | None) -> np.ndarray:
    """Draw the number of tables that serve one dish, for many dishes at once; without ``rng``, the number to expect.

    ``weight`` is the chance weight of opening a table. Customers sit down one by one at
    first, later in blocks that double in size and share one chance.
    """
    tables = np.minimum(customers, 1 if rng else 1.0)
    seated, block = 1, 1
    while (left := np.flatnonzero(customers > seated)).size:
        arrivals = np.minimum(customers[left] - seated, block)
        middle = seated + (arrivals - 1) / 2
        w = weight[left]
        chance = w / (w + np.maximum(middle - discount * tables[left], 1e-9))
        tables[left] += rng.binomial(arrivals, chance) if rng else arrivals * chance
        seated += block
        if seated >= 32:
            block = seated
    return tables


def _sample_subtree(rows: pd.DataFrame) -> pd.DataFrame:
    """Seat all restaurants whose context ends in the same character class; average their predictions."""
    last = int(rows["last"].iloc[0])
    rng = np.random.default_rng(last)
    top = np.zeros((32 ** (ORDER - 1), 256), np.int64)
    np.add.at(top, (rows["context"].to_numpy() >> 5, rows["value"].to_numpy()), rows["count"].to_numpy())
    tables = [None] * ORDER  # from the shortest context to the longest
    own = [np.zeros((32**k, 256)) for k in range(ORDER)]
    back = [np.zeros(32**k) for k in range(ORDER)]
    root = np.full(256, 1 / 256)
    predictive = [np.broadcast_to(root, (32**k, 256)) for k in range(ORDER)]
    for sweep in range(SWEEPS):
        customers = top
        counts = [None] * ORDER
        for k in reversed(range(ORDER)):
            served = tables[k] if tables[k] is not None else np.minimum(customers, 1)
            weight = (STRENGTH + SPELLING_DISCOUNT * served.sum(1, keepdims=True)) * predictive[k]
            cells = np.nonzero(customers)
            drawn = np.zeros_like(customers)
            drawn[cells] = _seat(customers[cells], weight[cells], SPELLING_DISCOUNT, rng)
            counts[k], tables[k] = customers, drawn
            if k:  # contexts with the same nearer bytes share a parent
                customers = drawn.reshape(32, 32 ** (k - 1), 256).sum(0)
        parent = root[None, :]
        for k in range(ORDER):
            total = STRENGTH + counts[k].sum(1)
            kept = (counts[k] - SPELLING_DISCOUNT * tables[k]) / total[:, None]
            passed = (STRENGTH + SPELLING_DISCOUNT * tables[k].sum(1)) / total
            predictive[k] = np.tile(parent, (32 if k else 1, 1))
            parent = kept + passed[:, None] * predictive[k]
            if sweep >= BURN_IN:
                own[k] += kept / (SWEEPS - BURN_IN)
                back[k] += passed / (SWEEPS - BURN_IN)
    return pd.DataFrame({"last": [last], "own": [[a.astype("f4").tobytes() for a in own]], "back": [[a.astype("f4").tobytes() for a in back]]})


def _spelling_model(words: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Fit the spelling restaurants on (word, tables); per context length: own share and share passed to the parent."""

    def cells(batches):
        for batch in batches:
            spelled = _Spelling(batch.column(0).to_pylist())
            if len(spelled.starts):
                lengths = np.diff(np.append(spelled.starts, len(spelled.values)))
                keys, where = np.unique(spelled.contexts * 256 + spelled.values, return_inverse=True)
                counts = np.bincount(where, np.repeat(batch.column(1).to_numpy(), lengths)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys >> 8), pa.array(keys & 255), pa.array(counts)], names=["context", "value", "count"])

    counts = words.mapInArrow(cells, "context long, value long, count long").groupBy("context", "value").agg(F.sum("count").alias("count"))
    parts = (
        counts.withColumn("last", F.col("context").bitwiseAND(31))
        .groupBy("last")
        .applyInPandas(_sample_subtree, "last long, own array<binary>, back array<binary>")
        .collect()
    )
    model = [(np.full(256, 1 / 256), np.ones(1))]
    for k in range(ORDER):
        own, back = np.zeros((32 ** (k + 1), 256), "f4"), np.ones(32 ** (k + 1), "f4")
        for part in parts:  # contexts never seen pass everything to their parent
            own[part["last"] :: 32] = np.frombuffer(part["own"][k], "f4").reshape(-1, 256)
            back[part["last"] :: 32] = np.frombuffer(part["back"][k], "f4")
        model.append((own, back))
    return model


def _draws(name: str, draws: int = WORD_DRAWS) -> list[str]:
    return [f"{name}_{k}" for k in range(draws)]


def _shared_restaurant(words: DataFrame, spelled_from: DataFrame, draws: int, keep: list[str]) -> DataFrame:
    """Seat ``words`` in the restaurant that all contexts share.

    ``words`` has word, served_0 and so on (its customers in each draw) and the columns to
    ``keep``; ``spelled_from`` (word, tables) has the tables from which spelling is learned.
    Adds the tables of the first draw (shared_0) and the log10 of the word's mean chance there.
    """
    model = words.sparkSession.sparkContext.broadcast(_spelling_model(spelled_from))
    opened = spelled_from.agg(F.sum("tables")).first()[0] or 0
    served, shared = _draws("served", draws), _draws("shared", draws)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            spelled = 10 ** np.maximum(_Spelling(batch.column("word").to_pylist()).log10(model.value), -300)
            weight = (STRENGTH + WORD_DISCOUNT * opened) * spelled
            tables = [pa.array(_seat(batch.column(c).to_numpy(), weight, WORD_DISCOUNT, rng)) for c in served]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelled), *tables], names=[*batch.schema.names, "spelled", *shared]).select([*keep, *served, "spelled", *shared])

    schema = ", ".join(f"{c} {words.schema[c].dataType.simpleString()}" for c in [*keep, *served])
    seated = stored(words.mapInArrow(seat, f"{schema}, spelled double" + "".join(f", {c} long" for c in shared)), "words")
    sums = seated.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in served + shared)).first()
    chances = [
        (F.col(served[k]) - WORD_DISCOUNT * F.col(shared[k]) + (STRENGTH + WORD_DISCOUNT * sums[draws + k]) * F.col("spelled")) / (STRENGTH + sums[k])
        for k in range(draws)
    ]
    return seated.select(*keep, "shared_0", F.log10(sum(chances) / draws).cast("float").alias("chance"))


def _shares(asked: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """One part's share of a bucket at a time: the places of its words, and all that it says of them."""
    for packed in asked.column("asked"):
        share = _unpack([packed.as_py()])
        yield np.cumsum(share.column("step").to_numpy(), dtype=np.int64), share


def _gathered_words(asked: DataFrame) -> DataFrame:
    """One row for each word, numbered in its bucket, with the sums of what all parts say of it."""

    def gather(rows: pa.Table) -> pa.Table:
        said, _ = _unpack_asked(rows)
        hashes, first, where = np.unique(_hashes(said.column("word")), return_index=True, return_inverse=True)
        count, served, opened = (np.bincount(where, c) for c in _columns(said, ("count", "served_0", "opened")))
        return pa.table({
            "bucket": np.full(len(first), rows.column("bucket")[0].as_py()), "place": np.arange(len(first)), "hash": hashes.view(np.int64),
            "word": said.column("word").take(pa.array(first)), "count": count.astype(np.int64), "served_0": served.astype(np.int64), "opened": opened.astype(np.float32),
        })

    return asked.groupBy("bucket").applyInArrow(gather, "bucket long, place long, hash long, word binary, count long, served_0 long, opened float")


def _places_of_words(parts: DataFrame, buckets: int, words: DataFrame) -> DataFrame:
    """For each part and bucket, the steps between the places of the part's words."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = _hashes(_unpack([packed]).column("word"))
                yield _dealt(part, buckets, hashes, hash=hashes)

    def find(asked: pa.Table, known: pa.Table) -> pa.Table:
        hashes = np.sort(known.column("hash").to_numpy().view(np.uint64))  # words are numbered by rising hash
        shares = [np.searchsorted(hashes, _unpack([a.as_py()]).column("hash").to_numpy()) for a in asked.column("asked")]
        steps = [_pack(step=np.diff(places, prepend=0).astype(np.int32)) for places in shares]
        return pa.table({"part": asked.column("part"), "bucket": asked.column("bucket"), "asked": pa.array(steps, pa.binary())})

    asked = parts.select("part", "words").mapInArrow(ask, ASKED)
    return asked.groupBy("bucket").cogroup(words.select("bucket", "hash").groupBy("bucket")).applyInArrow(find, ASKED)


def _word_answers(places: DataFrame, words: DataFrame, names: list[str]) -> DataFrame:
    """Tell each part the steps between its words, and the columns ``names`` of ``words`` for them."""

    def tell(asked: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("place")
        columns = dict(zip(names, _columns(known, names)))
        told = [_pack(step=share.column("step").to_numpy(), **{c: v[places] for c, v in columns.items()}) for places, share in _shares(asked)]
        return pa.table({"part": asked.column("part"), "bucket": asked.column("bucket"), "told": pa.array(told, pa.binary())})

    return places.groupBy("bucket").cogroup(words.select("bucket", "place", *names).groupBy("bucket")).applyInArrow(tell, TOLD)


def _with_sums(words: DataFrame, asked: DataFrame, summed: dict[str, str]) -> DataFrame:
    """Add to ``words`` the sums of what all parts say of them."""
    kinds = {"long": np.int64, "float": np.float32}

    def add(known: pa.Table, rows: pa.Table) -> pa.Table:
        known, sums = known.sort_by("place"), {c: np.zeros(len(known)) for c in summed}
        for places, said in _shares(rows):
            for c, total in sums.items():
                total[places] += said.column(c).to_numpy()  # a part names each word once
        for c, total in sums.items():
            known = known.append_column(c, pa.array(total.astype(kinds[summed[c]])))
        return known

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in words.schema] + [f"{c} {kind}" for c, kind in summed.items()])
    return words.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(add, schema)


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Score the whole texts of ``docs`` (doc_id, text), learning from the rows where the SQL condition
    ``held_out`` is not true.

    A-Z count as a-z; tokens are the words between white space and one end per text. Returns
    one row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under add-half unigram counts), score (log10
    probability under the Pitman-Yor model), perplexity (per token, from score).

    Null and empty texts consist of the end alone. Rows without a doc_id are scored and learned
    from like others, repeated rows count each time. Without training rows all words are spelled
    from a uniform distribution. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    parts = stored_by(docs.mapInArrow(_read_parts, "part long, n_words long, n_tokens long, docs binary, tokens binary, words binary"), "parts", "part")
    word_buckets, pair_buckets = (1 + (n or 0) // BUCKET for n in parts.agg(F.sum("n_words"), F.sum("n_tokens")).first())

    def ask_pairs(part: _Part) -> pa.RecordBatch:
        return _dealt(part.id, pair_buckets, part.keys, hash=part.keys, count=np.bincount(part.pair, ~part.held_out[part.text]).astype(np.int32))

    pairs = stored(parts.mapInArrow(_each_part(ask_pairs), ASKED).groupBy("bucket").applyInArrow(_count_pairs, f"{TOLD}, once long, twice long"), "pairs")
    once, twice = (n or 0 for n in pairs.agg(F.sum("once"), F.sum("twice")).first())
    discount = min(0.99, max(0.05, once / max(1, once + 2 * twice)))  # the usual estimate from pairs seen once and twice
    counted = _told(parts, pairs, "pairs_told")

    def one_table_each(part: _Part) -> pa.RecordBatch:
        total, own = _columns(part.pairs_told, ("total", "own"))
        tables = own & (total > 0)
        count = part.per_word(part.word, ~part.held_out[part.text])
        served, opened = (part.per_word(places, tables) for places in (part.after, part.before))
        return _dealt(part.id, word_buckets, part.hashes, word=part.words, count=count, served_0=served, opened=opened)

    words = stored(_gathered_words(counted.mapInArrow(_each_part(one_table_each), ASKED)), "words")
    places = stored(_places_of_words(parts, word_buckets, words), "places")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    first = _shared_restaurant(words, words.where("count > 0").select("word", F.lit(1).cast("long").alias("tables")), 1, ["bucket", "place", "word", "count", "opened"])

    def seat_pairs(part: _Part) -> pa.RecordBatch:
        total, own = _columns(part.pairs_told, ("total", "own"))
        steps, opened, chance = _columns(part.words_told, ("step", "opened", "chance"))
        rng, before, after = np.random.default_rng(part.id), part.before[own], part.after[own]
        weight = (STRENGTH + discount * opened[before]) * (10.0 ** chance.astype(float))[after]
        served = {c: part.per_word(after, _seat(total[own], weight, discount, rng)) for c in _draws("served")}
        tables = part.per_word(before, _seat(total[own], weight, discount, None))
        return _dealt(part.id, word_buckets, part.hashes, step=steps, **served, tables=tables)

    seated = _told(counted, _word_answers(places, first, ["opened", "chance"]), "words_told").mapInArrow(_each_part(seat_pairs), ASKED)
    known = first.select("bucket", "place", "word", "count", "opened", F.col("chance").alias("weight"))
    words = stored(_with_sums(known, seated, dict.fromkeys(_draws("served"), "long") | {"tables": "float"}), "words")
    kept = ["count", "opened", "weight", "tables"]
    last = _shared_restaurant(words, first.where("count > 0").select("word", F.col("shared_0").alias("tables")), WORD_DRAWS, ["bucket", "place", *kept])

    def score(part: _Part) -> pa.RecordBatch:
        pair_total = part.pairs_told.column("total").to_numpy()
        count, opened, weight, tables, chance = _columns(part.words_told, ("count", "opened", "weight", "tables", "chance"))
        weight, chance = 10.0 ** weight.astype(float), 10.0 ** chance.astype(float)
        before, after, n = part.before, part.after, len(part.held_out)
        own_tables = _seat(pair_total, (STRENGTH + discount * opened[before]) * weight[after], discount, None)
        p = (pair_total - discount * own_tables + (STRENGTH + discount * tables[before]) * chance[after]) / (STRENGTH + count[before])
        base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
        sums = [np.bincount(part.text, x, n) for x in ((count > 0)[part.word], base[part.word], np.log10(np.maximum(p, 1e-300))[part.pair])]
        columns = [part.doc_id.combine_chunks(), part.held_out, np.bincount(part.text, minlength=n), sums[0].astype(np.int64), *sums[1:]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = _told(counted, _word_answers(places, last, [*kept, "chance"]), "words_told").mapInArrow(
        _each_part(score), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
