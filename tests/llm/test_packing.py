"""Packing: an exact round trip of all ids, and full sequences."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from cellflow.llm.packing import pack_documents


def _ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def _check(rows, texts):
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        want, got = _ids(text), []
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert r.start == len(got) and r.length == len(r.ids) and r.doc_tokens == len(want)
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            got += r.ids
        assert got == want
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        size = sum(r.length for r in parts)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:i]) for i in range(len(parts))]
        assert size == parts[0].context_size <= 2048 and size & (size - 1) == 0


def test_round_trip_of_odd_texts(spark):
    texts = {
        1: None, 2: "", 3: " ", 4: "Hello there  world \n next\tline isn't it's we'll 12,345.67 x²", 5: "a b c d e f g h i j k l <|endoftext|> m",
        6: "été   naïve 日本語 テキスト 🙂 " * 40, 7: "word " * 9000, 8: "x" * 30_000, 9: "one two three four five six seven eight nine\nten eleven. ",
        10: "one two three four five six seven eight nine\n ten", 11: " lead one two three four five six seven eight nine", 12: "tail one two three four five six seven　 eight nine",
    }
    docs = spark.createDataFrame([(d, t, "s") for d, t in texts.items()], "doc_id long, text string, ids string")
    _check(pack_documents(docs, with_ids=True).collect(), texts)


def test_stored_documents_are_packed_without_padding(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack_documents(docs.repartition(3), with_ids=True).collect()
    _check(rows, texts)
    assert len(rows) < 2.5 * len(texts) + sum(r.length for r in rows) / 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_runs_of_one_kind(spark):
    texts = {1: " " * 3_000_000, 2: "\n" * 3_000_000, 3: "x" * 3_000_000, 4: "\u00a0\u2003" * 600_000 + "end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    _check(pack_documents(docs, with_ids=True).collect(), texts)
