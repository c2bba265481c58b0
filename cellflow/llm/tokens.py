"""Numbering the words of whole batches of texts at once (Arrow and numpy, inside tasks)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 16_000_000  # text handled in one go


def in_parts(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one column stay near ``size`` bytes together; no text is cut."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def numbered_words(data: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words between ASCII white space of a UTF-8 text: each as a number, and the distinct words by number."""
    words = pc.ascii_split_whitespace(pa.array([b"x " + data + b" x"], pa.binary()).cast(pa.string())).flatten()
    encoded = words[1:-1].dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(pa.binary()).to_pylist()
