"""Word splitting of whole Arrow batches: bytes are mapped, split and numbered in C++.

``split_words`` gives every word of a batch as a number into the batch's own
word list, so later steps work on integer arrays and touch each distinct word
once. Texts are never cut; batches are only sliced between documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time; one longer document is handled on its own.
SLICE_BYTES = 4 << 20

# A-Z become a-z; every other ASCII character that is no letter or digit separates words.
LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


class Words(NamedTuple):
    """Words of several texts: ``codes`` index ``distinct``; text i owns codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def text_column(column: pa.Array) -> pa.Array:
    """The column as plain strings, nulls as empty texts."""
    return pc.fill_null(column.cast(pa.string()), "")


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into parts of about ``max_bytes`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _mapped(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced through ``table``; offsets stay as they are."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = b"" if data is None else bytes(memoryview(data)[offsets[0] : offsets[-1]])
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(offsets - offsets[0])), pa.py_buffer(raw.translate(table))
    )


def split_words(texts: pa.Array, table: bytes | None = None) -> Words:
    """Split texts at ASCII white space, after mapping their bytes through ``table`` if given."""
    if len(texts) == 0:
        return Words(np.zeros(0, np.int64), np.zeros(1, np.int64), pa.array([], pa.string()))
    lists = pc.ascii_split_whitespace(_mapped(texts, table) if table else texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts -= starts[0]
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:  # texts that start or end with white space yield empty words
        kept = codes != blank
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return Words(codes, starts, coded.dictionary)


def gather(pool: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate pool[begins[i] : begins[i] + lengths[i]] for all i."""
    ends = np.cumsum(lengths)
    if len(ends) == 0 or ends[-1] == 0:
        return pool[:0]
    return pool[np.arange(ends[-1]) + np.repeat(begins - ends + lengths, lengths)]
