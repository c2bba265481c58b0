"""Packing documents into training sequences of several context sizes.

A document's full windows become sequences of their own. What remains of it is routed to
the smallest tier that holds it (for a window of 2048: 2048, 1024, 512 or 256 tokens). Each
tier is packed longest first. Gaps are filled with the longest pieces from shorter tiers
that fit, and at last by cutting one piece, so that sequences are full. Sequences of a tier
are dealt into step groups of equal token counts.

Every task packs the documents of its own partition: nothing is shuffled, tasks are
independent, and a repeated task gives the same sequences.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 2048
SMALLEST_TIER = 256
STEP_TOKENS = 32_768
END_ID = 1
POOL = 4096  # document remainders packed together

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "context_size int, step_group long"
)


def load_encoding(ranks: str, added: dict[str, int]) -> tiktoken.Encoding:
    """A byte-level BPE encoding from lines of base64 token and rank, and tokens that stand for whole strings."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=added
    )


class _Packer:
    """Packs pieces (length, document, start) of one partition."""

    def __init__(self, partition: int, window: int, smallest: int, step_tokens: int):
        self.window, self.smallest, self.step_tokens = window, min(smallest, window), step_tokens
        self.first = partition << 33
        self.sequences = 0
        self.by_size: dict[int, int] = defaultdict(int)
        self.pool: list[tuple[int, int, int]] = []
        self.out: list[tuple] = []

    def close(self, pieces: list[tuple[int, int, int]], size: int) -> None:
        group = self.by_size[size] * size // self.step_tokens
        self.by_size[size] += 1
        offset = 0
        for length, doc, start in pieces:
            self.out.append((doc, start, length, self.first + self.sequences, offset, size, self.first + group * 64 + size.bit_length()))
            offset += length
        self.sequences += 1

    def add(self, doc: int, tokens: int) -> None:
        full = tokens - tokens % self.window
        for start in range(0, full, self.window):
            self.close([(self.window, doc, start)], self.window)
        if tokens > full:
            self.pool.append((tokens - full, doc, full))

    def pack(self) -> None:
        """Empty the pool into full sequences; the last one may be cut at powers of two."""
        pool = self.pool
        pool.sort()
        while pool:
            pieces = [pool.pop()]
            size = self.smallest
            while size < pieces[0][0]:
                size *= 2
            gap = size - pieces[0][0]
            while gap and pool:
                at = bisect_right(pool, (gap, float("inf"), 0))
                if at:
                    piece = pool.pop(at - 1)
                else:
                    length, doc, start = pool.pop(0)
                    piece = (gap, doc, start)
                    insort(pool, (length - gap, doc, start + gap))
                pieces.append(piece)
                gap -= piece[0]
            if gap:
                self.cut_at_powers(pieces, size - gap)
            else:
                self.close(pieces, size)

    def cut_at_powers(self, pieces: list[tuple[int, int, int]], tokens: int) -> None:
        while tokens:
            size = room = 1 << (tokens.bit_length() - 1)
            tokens -= size
            taken = []
            while room:
                length, doc, start = pieces.pop(0)
                use = min(length, room)
                taken.append((use, doc, start))
                room -= use
                if use < length:
                    pieces.insert(0, (length - use, doc, start + use))
            self.close(taken, size)


class _Encoder:
    """Ids of whole texts. Where the fast encoding gives up on a very long run of white space, the plain one takes over."""

    def __init__(self, ranks: str, tokenizer: str):
        self.fast = load_encoding(ranks, {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]})
        self._tokenizer, self._plain = tokenizer, None

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self._plain = self._plain or Tokenizer.from_str(self._tokenizer)
            return self._plain.encode(text, add_special_tokens=False).ids


def _pieces(ranks, window: int, smallest: int, step_tokens: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*ranks.value)
        packer = _Packer(TaskContext.get().partitionId(), window, smallest, step_tokens)
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids: list[int | None] = []
        ids: list[bytes] = []

        def packed():
            packer.pack()
            rows, packer.out = packer.out, []
            parts = [memoryview(ids[doc])[4 * start : 4 * (start + length)] for doc, start, length, *_ in rows]
            columns = [
                pa.array([doc_ids[r[0]] for r in rows], pa.int64()),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.int64()),
                pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                pa.array([len(ids[r[0]]) // 4 for r in rows], pa.int64()),
                pa.array([r[3] for r in rows], pa.int64()),
                pa.array([r[4] for r in rows], pa.int64()),
                pa.array([r[5] for r in rows], pa.int32()),
                pa.array([r[6] for r in rows], pa.int64()),
            ]
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            if with_ids:
                ends = np.cumsum([0] + [len(p) // 4 for p in parts], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32))))
                names.append("ids")
            doc_ids.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                ids.append(np.array(encoder.ids(text.as_py() or ""), "<u4").tobytes() + end)
                packer.add(len(ids) - 1, len(ids[-1]) // 4)
                held += len(ids[-1])
                if len(ids) >= POOL or held > 64_000_000:
                    yield packed()
                    held = 0
        if ids:
            yield packed()

    return run


def pack_documents(
    docs: DataFrame,
    ranks_file: str | None = None,
    window: int = WINDOW,
    smallest_tier: int = SMALLEST_TIER,
    step_tokens: int = STEP_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and pack all tokens into sequences of at most ``window`` ids.

    ``ranks_file`` is a byte-level BPE vocabulary as ranks (by default byte_bpe_50k.tiktoken
    in the folder TOKENIZER_DIR). The JSON file of the same name lists added tokens, such as
    <|endoftext|>, which get their single id wherever a text holds them. A document's ids end with id 1; a null or empty text is
    that id alone. Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id, offset (ids before it in its sequence), context_size (the sequence's
    length), step_group, and with ``with_ids`` the ids themselves.

    Each id lies in exactly one piece and every sequence is full, so nothing needs padding:
    lengths are ``window``, a shorter tier or, for the last ids of a pool, smaller powers of
    two. Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as file, open(os.path.splitext(path)[0] + ".json") as tokenizer:
        ranks = docs.sparkSession.sparkContext.broadcast((file.read(), tokenizer.read()))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(
        _pieces(ranks, window, smallest_tier, step_tokens, with_ids), SCHEMA + ", ids array<int>" * with_ids
    )
