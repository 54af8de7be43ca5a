"""Benchmark passages in training texts, found through a positional inverted index.

The index is split by document: each block holds the postings (term, count,
positions) of a few thousand texts in a file of its own in the shared folder, so
later benchmarks are checked without reading the texts again. A search visits
every block on its own and holds one at a time, however many a task gets. For each window of benchmark words it starts from the
positions of the rarest term in the block and keeps those where the next
rarest terms stand at their places, which ends after one or two terms for
almost every window. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.binary_files import create, open_random
from propspark.llm.words import LETTERS_AND_DIGITS, gather, slices, split_words, text_column

# Unused positions between documents, so that no match spans two of them.
GAP = 64
BLOCKS_PER_TASK = 8


def build_index(documents: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of all texts under ``path`` and return the stored index.

    The index has a row for each block: the ids of its texts and the URI of its postings.
    Words are runs of ASCII letters and digits and of non-ASCII characters,
    lower-cased in ASCII. A null text has no words but keeps its document.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                words = split_words(text_column(part.column(text_col)), LETTERS_AND_DIGITS)
                sizes = np.diff(words.starts)
                place = np.arange(len(words.codes)) + GAP * np.repeat(np.arange(len(sizes)), sizes)
                by_term = np.argsort(words.codes, kind="stable")
                count = np.bincount(words.codes, minlength=len(words.distinct))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                block = pa.RecordBatch.from_arrays(
                    [one(pa.array(sizes)), one(words.distinct), one(pa.array(count)),
                     one(pa.array(place[by_term].astype(np.int32)))],
                    ["sizes", "terms", "counts", "positions"])
                uri, out = create(f"{path}/postings", ".arrow")
                packed = pa.ipc.IpcWriteOptions(compression="zstd")
                with out, pa.ipc.new_stream(out, block.schema, options=packed) as stream:
                    stream.write_batch(block)
                yield pa.RecordBatch.from_arrays([one(part.column(id_col)), pa.array([uri])], ["ids", "postings"])

    kind = documents.schema[id_col].dataType.simpleString()
    blocks = documents.select(id_col, text_col).mapInArrow(post, f"ids array<{kind}>, postings string")
    blocks.write.parquet(f"{path}/blocks")
    return documents.sparkSession.read.parquet(f"{path}/blocks")


class Windows(NamedTuple):
    """Benchmark windows: ``groups`` holds (codes into ``terms``, item row) for each window length."""

    names: list[str]
    terms: pa.Array
    groups: list[tuple[np.ndarray, np.ndarray]]


def store_items(benchmark: DataFrame, folder: str, *, id_col: str = "item_id", text_col: str = "text") -> list[str]:
    """Write benchmark items to small files that tasks read one at a time; returns their URIs.

    Items without an id or a text are left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                uri, out = create(folder, ".arrow")
                with out, pa.ipc.new_stream(out, part.schema) as stream:
                    stream.write_batch(part)
                yield pa.RecordBatch.from_pydict({"uri": [uri]})

    items = benchmark.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text")).dropna()
    return [r.uri for r in items.mapInArrow(write, "uri string").collect()]  # one file for each 4 MB of items


@lru_cache(maxsize=4)
def load_windows(uri: str, window: int) -> Windows:
    """All windows of ``window`` words of a file's items; a shorter item is one window."""
    with open_random(uri) as f:
        items = pa.ipc.open_stream(f).read_all().combine_chunks()
    words = split_words(text_column(items["text"].combine_chunks()), LETTERS_AND_DIGITS)
    sizes = np.diff(words.starts)
    groups = []
    for n in np.unique(np.minimum(sizes, window)).tolist():
        if n:
            rows = np.flatnonzero(np.minimum(sizes, window) == n)
            each = sizes[rows] - n + 1
            starts = np.repeat(words.starts[rows] - np.cumsum(each) + each, each) + np.arange(each.sum())
            groups.append((words.codes[starts[:, None] + np.arange(n)], np.repeat(rows, each)))
    return Windows(items["name"].to_pylist(), words.distinct, groups)


def match(codes: np.ndarray, slot: np.ndarray, count: np.ndarray, keys: np.ndarray, begin: np.ndarray,
          span: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (rows of ``codes``) and start positions where all terms occur at their places.

    ``slot`` maps window terms to terms of the block (-1: absent) and ``keys``
    holds slot * span + position in ascending order. With ``slack`` a term may
    stand that many words from its place.
    """
    terms = slot[codes]
    rows = np.flatnonzero((terms >= 0).all(1))
    terms = terms[rows]
    order = np.argsort(count[terms], axis=1, kind="stable")  # rarest first
    rare = np.take_along_axis(terms, order[:, :1], 1)[:, 0]
    k = np.repeat(np.arange(len(rows)), count[rare])
    start = gather(keys, begin[rare], count[rare]) - rare[k] * span - order[k, 0]
    for i in range(1, codes.shape[1]):
        offset = order[k, i]
        want = terms[k, offset] * span + start + offset
        at = np.searchsorted(keys, want - slack)
        kept = (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= want + slack)
        k, start = k[kept], start[kept]
    return rows[k], start


def find_passages(
    index: DataFrame, items: list[str], *, window: int = 10, slack: int = 2, id_col: str = "doc_id"
) -> DataFrame:
    """Search the stored ``items`` in every document of ``index``.

    One row per document: its id, ``n_words``, ``n_hit`` (words inside any
    exact occurrence of a window), ``items`` (names of items with an exact
    occurrence, in string order) and ``near_items`` (those with a window whose
    words all stand within ``slack`` words of their places). Without benchmark
    items nothing is hit.
    """
    if window + 2 * slack >= GAP:
        raise ValueError(f"a window and twice its slack must stay under {GAP} words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                with open_random(batch.column("postings")[row].as_py()) as f:
                    block = pa.ipc.open_stream(f).read_next_batch()
                sizes, terms, counts, places = (block.column(c)[0].values for c in block.schema.names)
                sizes, count, places = sizes.to_numpy(), counts.to_numpy(), places.to_numpy()
                first = np.cumsum(sizes) - sizes + GAP * np.arange(len(sizes))
                span = int(first[-1] + sizes[-1]) + 2 * GAP
                keys = np.repeat(np.arange(len(count)) * span, count) + places
                begin = np.cumsum(count) - count
                edge = np.zeros(span + 1, np.int64)
                found: dict[int, set[str]] = {}
                near: dict[int, set[str]] = {}
                for uri in items:
                    windows = load_windows(uri, window)
                    slot = pc.fill_null(pc.index_in(windows.terms, terms), -1).to_numpy().astype(np.int64)
                    for codes, item in windows.groups:
                        for off, into in ((0, found), (slack, near)):
                            w, start = match(codes, slot, count, keys, begin, span, off)
                            if not off:
                                edge += np.bincount(start, minlength=span + 1)
                                edge -= np.bincount(start + codes.shape[1], minlength=span + 1)
                            doc = np.searchsorted(first, start + off, side="right") - 1
                            for d, i in np.unique(np.stack([doc, item[w]], 1), axis=0).tolist():
                                into.setdefault(d, set()).add(windows.names[i])
                covered = np.concatenate([[0], np.cumsum(np.cumsum(edge) > 0)])
                n = range(len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes), pa.array(covered[first + sizes] - covered[first]),
                     pa.array([sorted(found.get(d, ())) for d in n], pa.list_(pa.string())),
                     pa.array([sorted(near.get(d, ())) for d in n], pa.list_(pa.string()))],
                    [id_col, "n_words", "n_hit", "items", "near_items"])

    kind = index.schema["ids"].dataType.elementType.simpleString()
    tasks = -(-index.count() // BLOCKS_PER_TASK)
    return index.repartition(max(1, tasks)).mapInArrow(
        search, f"`{id_col}` {kind}, n_words long, n_hit long, items array<string>, near_items array<string>")
