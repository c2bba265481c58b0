"""Finding the records of JSON documents of any layout and size.

Documents are read as text that Spark splits at opening braces, so many tasks share a large
document, also one that fills a single line. Whether a brace opens a record depends on all
text before it: on open strings and open braces. A first pass sums that up for each split of
a document that has several; only these few numbers per split reach the driver. The second
pass then cuts records out, and joins those that lie across splits.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Functions of this module travel with the job, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = " \t\r\n"
BETWEEN = SPACE + ",[]\ufeff"  # what may stand between records
_NEVER = -(1 << 40)
_LINE = re.compile(r"\n(?=\{)")
_END = re.compile(r"[ \t\n\x0b\f\r,\]]+\Z")
_SIGNS = np.isin(np.arange(256), list(b'{}"\n'))
_TOKEN = re.compile(r'"(?:[^"\\\n]|\\.)*"?|\}')


def _traits(rows: list[str]) -> Iterator[tuple[bool, int, int, int]]:
    """Of each row: whether it has a line break, its quotes since then, and its closing braces if it starts outside or inside a string.

    Strings end at line breaks at the latest, as JSON allows none inside them.
    """
    text = np.frombuffer(bytearray(("{" + "{".join(rows)).encode()), np.uint8)  # rows hold no opening brace
    slashes = np.flatnonzero(text[:-1] == ord("\\"))
    run = np.maximum.accumulate(np.where(np.diff(slashes, prepend=-2) != 1, slashes, 0))
    escaped = slashes[(slashes - run) % 2 == 0] + 1
    text[escaped[~np.isin(text[escaped], (ord("\n"), ord("{")))]] = 0

    signs = text[_SIGNS[text]]
    opens = np.flatnonzero(signs == ord("{"))
    row = np.cumsum(signs == ord("{")) - 1
    quotes, lines = np.cumsum(signs == ord('"')), np.cumsum(signs == ord("\n"))
    unbroken = lines == lines[opens][row]
    quotes -= np.maximum.accumulate(np.where((signs == ord("\n")) | (signs == ord("{")), quotes, 0))
    closing = ((signs == ord("}")) & (quotes % 2 == within) for within in (0, unbroken))
    last = np.append(opens[1:], len(signs)) - 1
    return zip((~unbroken[last]).tolist(), quotes[last].tolist(), *(np.bincount(row[c], minlength=len(rows)).tolist() for c in closing))


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[list[str]]]]:
    """(path, start, rows in parts) of each split that a task reads."""

    def parts():
        for batch in batches:
            path, start = batch.column(1), batch.column(2)
            other = pc.or_(*(pc.not_equal(c[1:], c[:-1]) for c in (path, start)))
            cuts = [0, *(np.flatnonzero(other) + 1).tolist(), batch.num_rows]
            yield from ((path[a].as_py(), start[a].as_py(), batch.column(0)[a:b].to_pylist()) for a, b in zip(cuts, cuts[1:]) if b > a)

    for (path, start), found in groupby(parts(), key=lambda p: p[:2]):
        yield path, start, (rows for *_, rows in found)


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each split does to a scan that enters it outside or inside a string.

    A scan that enters with ``d`` open braces leaves with ``max(d + change, least)``.
    """
    for path, start, parts in _splits(batches):
        inside, change, least = [False, True], [0, 0], [_NEVER, _NEVER]
        first = start == 0
        for rows in parts:
            for broken, quotes, *closing in _traits(rows):
                for k in (0, 1):
                    step = (not inside[k] and not first) - closing[inside[k]]
                    change[k], least[k] = change[k] + step, max(least[k] + step, 0)
                    inside[k] = bool(quotes % 2) if broken else inside[k] ^ bool(quotes % 2)
                first = False
        yield pa.RecordBatch.from_pylist([{"path": path, "start": start, "inside": inside, "change": change, "least": least}])


def _states_at_splits(chunks: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """Whether a string is open where a split starts, and how many braces are; only for documents of several splits."""
    several = chunks.where("size > length").select("value", "path", "start")
    states, before = {}, None
    effects = several.mapInArrow(_summed_up, "path string, start long, inside array<boolean>, change array<long>, least array<long>").collect()
    for e in sorted(effects, key=lambda e: (e["path"], e["start"])):
        if e["path"] != before:
            before, inside, depth = e["path"], False, 0
        states[e["path"], e["start"]] = inside, depth
        depth, inside = max(depth + e["change"][inside], e["least"][inside]), e["inside"][inside]
    return states


def _cut(row: str, inside: bool, depth: int) -> int:
    """The end of the brace in ``row`` that closes the last of ``depth`` open ones."""
    for token in _TOKEN.finditer('"' + row if inside else row):
        if token.group() == "}":
            depth -= 1
            if not depth:
                return token.end() - inside
    return len(row)


def _records(states, across: bool):
    """Texts of whole records and of anything else between them, or the parts of records that lie ``across`` splits.

    Each part comes with the split it is from and whether the record opens or closes there.
    """

    def batch(path: str, found: list[tuple[str, int | None, bool, bool]]) -> pa.RecordBatch:
        return _batch(path, [f for f in found if (f[1] is not None) == across])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        several = {path for path, _ in states.value}
        for path, start, parts in _splits(batches):
            inside, depth = states.value[path, start] if start else (False, 0)
            continued = bool(inside or depth)
            record: list[str] = []  # rows of the open record
            first, before = start == 0, ""
            for rows in parts:
                found: list[tuple[str, int | None, bool, bool]] = []
                for row, (broken, quotes, *closing) in zip(rows, _traits(rows)):
                    rest = row
                    if not first:
                        if depth and not inside and not continued and before.rstrip(SPACE).endswith("}"):
                            # Braces follow each other without a comma: one is missing further up.
                            found += ((line.strip(SPACE + ","), None, True, True) for line in _LINE.split("".join(record)))
                            record, depth = [], 0
                        opened = depth + (not inside)
                        depth = max(0, opened - closing[inside])
                        end = len(row) if depth or not closing[inside] else _cut(row, inside, opened)
                        record.append("{" + row[:end])
                        rest = row[end:]
                        if not depth and closing[inside]:
                            found.append(("".join(record), start if continued else None, not continued, True))
                            record, continued = [], False
                    if rest := rest.strip(BETWEEN):
                        found.append((rest, None, True, True))
                    inside = bool(quotes % 2) if broken else inside ^ bool(quotes % 2)
                    first, before = False, row
                yield batch(path, found)
            if record and path in several:
                yield batch(path, [("".join(record), start, not continued, False)])
            elif record:  # the document ends within it
                yield batch(path, [(_END.sub("", line), None, True, True) for line in _LINE.split("".join(record))])

    return run


def _batch(path: str, found: list[tuple[str, int | None, bool, bool]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ((),) * 4
    kinds = (pa.string(), pa.int64(), pa.bool_(), pa.bool_())
    arrays = [pa.array([path] * len(found), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds))]
    return pa.RecordBatch.from_arrays(arrays, names=["path", "text", "start", "opens", "closes"])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(text, path) of every record in the JSON documents below ``folder``.

    A document is an array or a sequence of objects, with any white space: on one line,
    indented, one object per line. A record is the text from an object's opening brace to the
    brace that closes it. Other text between records is a row too, so nothing is lost: parsing
    shows what is readable. A record with a missing brace ends where two objects follow each
    other without a comma, and gives back the lines that it had swallowed.

    Records need not fit a split, but must fit a task's memory; documents need not. Documents
    must not change while they are read.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:  # both passes must see the same splits
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    meta = {"path": "file_path", "start": "file_block_start", "size": "file_size", "length": "file_block_length"}
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "{").text(folder)
    chunks = text.select("value", *(F.col(f"_metadata.{c}").alias(n) for n, c in meta.items()))
    states = spark.sparkContext.broadcast(_states_at_splits(chunks))
    columns = "path string, text string, start long, opens boolean, closes boolean"
    whole = chunks.select("value", "path", "start").mapInArrow(_records(states, across=False), columns).select("text", "path")
    if not states.value:
        return whole

    found = chunks.where("size > length").select("value", "path", "start").mapInArrow(_records(states, across=True), columns)
    at = Window.partitionBy("path").orderBy("start", "opens")  # one or two parts per split
    parts = found.withColumn("record", F.sum(F.col("opens").cast("int")).over(at))
    parts = parts.groupBy("path", "record").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "opens", "text")))["text"], "").alias("text"), F.bool_or("closes").alias("closed")
    )
    lines = F.when(F.col("closed"), F.array("text")).otherwise(F.split("text", _LINE.pattern))
    joined = parts.select(F.explode(lines).alias("text"), "path", "closed")
    joined = joined.select(F.when(F.col("closed"), F.col("text")).otherwise(F.regexp_replace("text", _END.pattern.replace("Z", "z"), "")).alias("text"), "path")
    return whole.union(joined)
