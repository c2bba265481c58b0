"""Near-duplicate documents: MinHash signatures joined within a Hamming distance.

Every distinct shingle set gets a signature of 8-bit MinHash symbols, cut into chunks.
Two signatures that differ in at most ``2 * chunks - 1`` symbols have, by the pigeonhole
principle, a chunk with at most one differing symbol. Indexing each chunk once per symbol
left out therefore brings every such pair together in at least one bucket. Candidates are
then confirmed on their full shingle sets.

Large buckets are never expanded into all pairs. Each set is first compared with the
nearest of its bucket centres. Sets that are linked by then need no further check. In
buckets that still hold several components, the sets outside the largest one are compared
with all others inside the task, and only the links that join components come out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.bitmaps import free_name, rows_in, rows_not_in
from cellflow.llm.components import components
from cellflow.llm.shingles import mix, shingle_set
from cellflow.llm.store import stored

CHUNK = 5  # symbols per chunk
MISSED = 5e-5  # accepted chance that a pair exactly at the threshold shares no bucket
BLOCK = 2048  # bucket members compared in one go; larger buckets are compared block by block

_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_OFFSETS = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64)


def chunk_count(similarity: float) -> int:
    """Chunks needed so that a pair at ``similarity`` has one with at most one differing symbol."""
    same = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return max(1, math.ceil(math.log(MISSED) / math.log(max(1e-9, 1 - same))))


def widest_distance(similarity: float, symbols: int) -> int:
    """Signature distance that a pair at ``similarity`` exceeds with a chance below one in a million."""
    p, chance, tail = 1 - similarity, 0.0, symbols
    for d in range(symbols, 0, -1):
        chance += math.comb(symbols, d) * p**d * (1 - p) ** (symbols - d)
        if chance > 1e-6:
            break
        tail = d - 1
    return tail


def signature(shingles: np.ndarray, symbols: int) -> np.ndarray:
    least = np.full(symbols, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        part = shingles[i : i + 2048, None] * _FACTORS[:symbols] + _OFFSETS[:symbols]
        np.minimum(least, part.min(axis=0), out=least)
    return (mix(least) & np.uint64(255)).astype(np.uint8)


def bucket_keys(signs: np.ndarray) -> np.ndarray:
    """For each signature one key per chunk and left-out symbol: the chunk's other symbols and the key's slot."""
    chunks = signs.reshape(len(signs), -1, CHUNK).astype(np.int64)
    keys = np.empty_like(chunks)
    for out in range(CHUNK):
        value = np.arange(chunks.shape[1]) * CHUNK + out
        for i in range(CHUNK):
            if i != out:
                value = value * 256 + chunks[:, :, i]
        keys[:, :, out] = value
    return keys.reshape(len(signs), -1)


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put each set into its buckets."""
    for batch in batches:
        if batch.num_rows:
            keys = bucket_keys(_signs(batch))
            ids = np.repeat(batch.column("set_id").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], names=["set_id", "key"])


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum(dtype=np.uint64) ^ np.uint64(len(shingles))])).view(np.int64)[0])


def _sketches(width: int, symbols: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, signs = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                if len(shingles):
                    ids.append(_set_id(shingles))
                    signs.append(signature(shingles, symbols).tobytes())
                else:
                    ids.append(None)
                    signs.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(signs, pa.binary())],
                names=["doc_id", "text_id", "n_shingles", "set_id", "sign"],
            )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t.as_py(), width) for t in part.column(1).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["wanted", "set_id", "shingles"],
                )

    return run


def _by_group(compare, names: list[str], by: tuple[str, ...] = ("key", "block")):
    """Apply ``compare`` to each group of two sets or more; rows arrive sorted by the columns ``by``."""

    def bounds(table: pa.Table) -> np.ndarray:
        keys = np.stack([table.column(c).to_numpy() for c in by])
        return np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1

    def whole_groups(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            if len(cuts := bounds(rest)):
                yield rest.slice(0, cuts[-1]), np.append(0, cuts)
                rest = rest.slice(cuts[-1])
        if rest is not None and rest.num_rows:
            yield rest, np.append(0, [*bounds(rest), rest.num_rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            found = [compare(table.slice(a, b - a)) for a, b in zip(cuts.tolist(), cuts[1:].tolist()) if b - a > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    return run


def _signs(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("sign").to_pylist()), np.uint8).reshape(rows.num_rows, -1)


def _columns(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return group.column("set_id").to_numpy(), group.column("component").to_numpy(), _signs(group)


def _near_centre(farthest: int):
    """Pair the sets of a bucket with its first one."""

    def compare(group: pa.Table):
        ids, _, signs = _columns(group)
        far = (signs != signs[0]).sum(axis=1)
        near = (far <= farthest) & (ids != ids[0])
        return ids[near], np.full(near.sum(), ids[0]), far[near]

    return compare


def _near_others(farthest: int):
    """The sets of a bucket whose signature is near that of a set of another component, with a digest of them all."""

    def compare(group: pa.Table):
        ids, parts, signs = _columns(group)
        near = np.zeros(len(ids), bool)
        for at in range(0, len(ids), 256):
            rows = slice(at, at + 256)
            far = np.zeros((len(ids[rows]), len(ids)), np.uint8)
            for k in range(signs.shape[1]):
                far += signs[rows, k, None] != signs[None, :, k]
            near[rows] = ((far <= farthest) & (parts[rows, None] != parts[None, :])).any(axis=1)
        digest = mix(ids[near].view(np.uint64)).sum(dtype=np.uint64).view(np.int64)
        return np.full(near.sum(), digest), ids[near], parts[near]

    return compare


def _joining_links(percent: int):
    """Links on full sets that join the components of a bucket, at most one for each joined."""

    def compare(group: pa.Table):
        ids, parts = group.column("set_id").to_numpy(), group.column("component").to_numpy().copy()
        shingles = group.column("shingles").combine_chunks()
        sizes = np.diff(shingles.offsets.to_numpy())
        values, owners = shingles.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(values, kind="stable")
        sorted_values, owners = values[order], owners[order]
        names, counts = np.unique(parts, return_counts=True)
        links, ends = [], np.cumsum(sizes)
        for x in np.flatnonzero(parts != names[counts.argmax()]):
            own = values[ends[x] - sizes[x] : ends[x]]
            low, high = np.searchsorted(sorted_values, own), np.searchsorted(sorted_values, own, "right")
            lengths = high - low
            at = np.repeat(low - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(owners[at], minlength=len(ids))
            alike = shared * 100 >= (sizes[x] + sizes - shared) * percent
            while len(other := np.flatnonzero(alike & (parts != parts[x]))):
                links.append((ids[x], ids[other[0]]))
                parts[parts == parts[other[0]]] = parts[x]
        links = np.array(links, np.int64).reshape(-1, 2)
        return links[:, 0], links[:, 1]

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input
    row: doc_id, n_shingles, component_id (the smallest doc_id reachable over links), kept
    (doc_id = component_id). Similarity is compared in whole percent.

    Null or empty texts have no shingles and link to nothing. Texts shorter than ``width``
    words count as one shingle. Rows without a doc_id stand alone: their component_id is
    null and they are kept. Repeated rows fall into one component. An empty table gives no rows.
    """
    grouped = _groups(docs, width, similarity)
    first = F.col("first.doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce(first, "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce(first, "doc_id"), F.lit(True)).alias("kept"),
    )


def _groups(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """(doc_id, text_id, n_shingles, first) of every row, where ``first`` is the row of its group with the smallest doc_id and text_id.

    Equal texts have the same text_id. Rows without shingles have no group and no ``first``.
    """
    percent, chunks = round(similarity * 100), chunk_count(similarity)
    symbols = chunks * CHUNK
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _text_id())
    marks = stored(
        docs.mapInArrow(_sketches(width, symbols), "doc_id long, text_id long, n_shingles long, set_id long, sign binary"), "marks"
    )
    linked = _linked_sets(docs, marks, width, percent, widest_distance(similarity, symbols))

    grouped = marks.select("doc_id", "text_id", "n_shingles", "set_id").join(linked, F.col("set_id") == F.col("node"), "left")
    grouped = stored(grouped.select("doc_id", "text_id", "n_shingles", F.coalesce("component", "set_id").alias("group")), "grouped")
    first = grouped.where("group is not null and doc_id is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_id")).alias("first"))
    return grouped.join(stored(first, "first"), "group", "left")  # both sides are tables, so that the join can split large groups


def _text_id():
    return F.xxhash64(F.col("text").cast("string")).alias("text_id")


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest doc_id.

    All columns are kept. Different texts that share a doc_id are judged separately. Of rows
    that repeat both, one stays if any does. Texts without words and rows without a doc_id all stay.
    """
    grouped = stored(_groups(docs, width, similarity).where("doc_id is not null and first is not null"), "judged")
    keys = ["doc_id", free_name(docs.columns, "text_id")]
    stays = F.struct("doc_id", "text_id") == F.col("first")
    repeated = grouped.where(stays).groupBy("doc_id", "text_id").count().where("count > 1").select("doc_id", "text_id").toDF(*keys)
    leaving = grouped.where(~stays).select("doc_id", "text_id").distinct().toDF(*keys)
    rows = docs.withColumn(keys[1], _text_id())
    once = rows_in(rows, repeated, keys).dropDuplicates(keys)
    return rows_not_in(rows, leaving.union(repeated), keys).union(once).select(docs.columns)


def _linked_sets(docs: DataFrame, marks: DataFrame, width: int, percent: int, farthest: int) -> DataFrame:
    """(node, component) of all shingle sets that are linked to another one."""
    sets = marks.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("wanted"), F.min("sign").alias("sign")
    )
    sets = stored(sets, "sets")
    members = sets.select("set_id", "sign").mapInArrow(_bucketed, "set_id long, key long")
    full = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(members.join(full, "key").join(sets.select("set_id", "sign"), "set_id"), "buckets")

    alone = F.col("set_id").alias("component")
    centred = _grouped(buckets.withColumn("block", _own_block()).select("key", "block", "set_id", alone, "sign"))
    pairs = centred.mapInArrow(_by_group(_near_centre(farthest), ["a", "b", "distance"]), "a long, b long, distance long")
    linked = components(_confirmed(pairs.groupBy("a").agg(F.min_by("b", "distance").alias("b")), docs, sets, width, percent))

    found = stored(_unsettled(buckets, linked, farthest), "unsettled")
    full = _shingles_of(found.select("set_id").distinct(), docs, sets, width)
    joined = _grouped(found.join(full, "set_id").withColumn("shingles", F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int"))), "members")
    links = joined.mapInArrow(_by_group(_joining_links(percent), ["a", "b"], ("members",)), "a long, b long").distinct()
    links = _confirmed(links, docs, sets, width, percent)
    return components(links.union(linked.select("component", "node")))


def _grouped(rows: DataFrame, *by: str) -> DataFrame:
    by = by or ("key", "block")
    return rows.repartition(*by).sortWithinPartitions(*by, "set_id")


def _own_block():
    return F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / BLOCK))


def _unsettled(buckets: DataFrame, linked: DataFrame, farthest: int) -> DataFrame:
    """Sets that share a bucket with a similar one of another component; every pair of a bucket's blocks meets.

    Similar sets meet in many buckets. Buckets in which the same sets are found have the same
    ``members`` and give one group, so that these sets are compared once.
    """
    rows = buckets.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "key", "set_id", "sign", "n", F.coalesce("component", "set_id").alias("component")
    )
    mixed = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = rows.join(mixed.select("key"), "key", "left_semi")
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = rows.withColumn("own", _own_block()).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.withColumn("block", F.least("own", "other") * blocks + F.greatest("own", "other"))
    found = _grouped(rows.select("key", "block", "set_id", "component", "sign")).mapInArrow(
        _by_group(_near_others(farthest), ["members", "set_id", "component"]), "members long, set_id long, component long"
    )
    return found.distinct()


def _shingles_of(ids: DataFrame, docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """(set_id, shingles) of the given sets, from one of the documents that has each."""
    wanted = ids.join(sets.select("set_id", "wanted"), "set_id")
    texts = rows_in(docs.select("doc_id", "text"), wanted.select(F.col("wanted").alias("doc_id")).distinct(), ["doc_id"])
    full = texts.mapInArrow(_full_sets(width), "wanted long, set_id long, shingles array<long>")
    return stored(full.join(wanted, ["wanted", "set_id"], "left_semi").dropDuplicates(["set_id"]).select("set_id", "shingles"), "shingles")


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = stored(pairs.select("a", "b"), "pairs")
    full = _shingles_of(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), docs, sets, width)
    both = pairs.join(full.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b").join(
        full.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a"
    )
    shared = F.size(F.array_intersect("left", "right"))
    return both.where(shared * 100 >= (F.size("left") + F.size("right") - shared) * percent).select("a", "b")
