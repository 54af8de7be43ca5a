"""Packing documents into token sequences of fixed size by fitted patterns.

A few thousand possible lengths describe any corpus, so the plan is made on
the histogram of lengths, whatever the number of documents. Patterns of few
documents that fill a sequence exactly are enumerated, their repeat counts
are fitted to the histogram by non-negative least squares and rounded down,
and what remains is packed best fit first. The plan is a list of ranges
("the next 812 documents of length 977 go to sequences 4000 to 4811 at offset
2100"), which each task applies to its own rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.tokens import encoder
from propspark.llm.words import slices
from propspark.operators.ranking import row_numbers
from propspark.sources.storage import new_run_dir


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, *, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` tokens into pieces.

    One row per piece: id, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids_crc32``. Each document ends with
    ``end_id``, so a null or empty text is one piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                ids, starts = encoder(tokenizer).encode(part.column(text_col))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                sizes = np.diff(starts) + 1
                first = np.cumsum(sizes) - sizes
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                raw, begin = memoryview(ids.tobytes()), first[row] + start
                crc = [zlib.crc32(raw[4 * b : 4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64())],
                    [id_col, "piece", "start", "length", "ids_crc32"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def exact_patterns(count: np.ndarray, most: int = 30_000) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence exactly; unused places are 0.

    ``count[n]`` is the number of documents of length n. All patterns of one
    and two lengths are listed, then those of three whose rarest length is
    most frequent.
    """
    capacity = len(count) - 1
    found = [np.array([[capacity, 0, 0]])]
    have = np.flatnonzero(count)
    have = have[have < capacity]
    pair = have[(have >= capacity - have) & (count[capacity - have] > 0)]
    found.append(np.stack([pair, capacity - pair, 0 * pair], 1))
    if len(have):
        spots = []
        for a in have[have >= -(-capacity // 3)]:
            b = have[(have <= a) & (2 * have >= capacity - a) & (have < capacity - a)]
            b = b[count[capacity - a - b] > 0]
            triple = np.stack([np.full(len(b), a), b, capacity - a - b], 1)
            rarest = count[triple].min(1)
            spots.append(triple[np.argsort(-rarest, kind="stable")[: max(4, most // len(have))]])
        found += spots
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, count: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern whose lengths best add up to ``count``.

    Multiplicative updates keep every repeat count at or above zero.
    """
    target = count.astype(float).copy()
    target[0] = 0
    repeats = np.full(len(patterns), max(1.0, target.sum() / max(1, len(patterns)) / 3))
    pull = target[patterns].sum(1)
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(count))
        used[0] = 0
        repeats *= pull / np.maximum(used[patterns].sum(1), 1e-12)
    return repeats


def packing_plan(count: np.ndarray, shares: tuple[float, ...] = (1.0, 0.9, 0.6)) -> tuple[np.ndarray, int]:
    """Ranges that place every document, and the number of sequences.

    ``count[n]`` is the number of documents of length n, n from 1 to the
    capacity. Each row of the plan: length, first rank among the documents of
    that length, first sequence, offset. Rank and sequence rise together from
    there until the next row of the same length. The fitted repeats are tried
    at several ``shares``, which leave more or fewer short documents to fill
    gaps; the plan with the fewest sequences is returned.
    """
    patterns = exact_patterns(count)
    repeats = fit_repeats(patterns, count)
    plans = [_plan(count, patterns, np.floor(share * repeats + 1e-9).astype(np.int64)) for share in shares]
    return min(plans, key=lambda p: p[1])


def _plan(count: np.ndarray, patterns: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, int]:
    left = count.astype(np.int64).copy()
    left[0] = 0
    capacity, ranges, sequences = len(count) - 1, [], 0
    taken = np.zeros(len(count), np.int64)

    def place(length: int, times: int, first: int, offset: int) -> None:
        ranges.append((length, taken[length], first, offset))
        taken[length] += times
        left[length] -= times

    for p in np.argsort(-repeats, kind="stable"):
        lengths, places = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        times = int(min(repeats[p], (left[lengths] // places).min()))
        if times > 0:
            offset = 0
            for length in patterns[p][patterns[p] > 0].tolist():
                place(length, times, sequences, offset)
                offset += length
            sequences += times
    # Residual documents, longest first, each to the fullest sequence that has room.
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
    free = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        while left[length]:
            fit = np.flatnonzero(free[length:])
            if len(fit):
                space = length + int(fit[0])
                first, many = room[space].pop()
            else:
                space, first, many = capacity, sequences, int(left[length])
                sequences += many
            times = min(many, int(left[length]))
            if times < many:
                room.setdefault(space, []).append((first + times, many - times))
            free[space] = bool(room.get(space))
            place(length, times, first, capacity - space)
            if space > length:
                room.setdefault(space - length, []).append((first, times))
                free[space - length] = True
    return np.array(ranges, np.int64).reshape(-1, 4), sequences


def pack(items: DataFrame, capacity: int, *, order_by: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Rows are numbered by length and ``order_by``; equal rows may swap places.
    An empty table gives an empty result.
    """
    count = np.zeros(capacity + 1, np.int64)
    for r in items.groupBy("length").count().collect():  # at most ``capacity`` rows
        count[r["length"]] = r["count"]
    plan, _ = packing_plan(count)
    before = np.cumsum(count) - count  # documents of smaller lengths
    at = before[plan[:, 0]] + plan[:, 1]
    by_rank = np.argsort(at, kind="stable")
    # The plan has a bounded number of ranges, however many documents there are.
    shared = items.sparkSession.sparkContext.broadcast((at[by_rank], plan[by_rank, 2], plan[by_rank, 3]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, first, offset = shared.value
        for batch in batches:
            rank = batch.column("__rank").to_numpy() - 1
            k = np.searchsorted(at, rank, side="right") - 1
            columns = [c for c in batch.schema.names if c != "__rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(first[k] + rank - at[k]), pa.array(offset[k])],
                [*columns, "sequence_id", "offset"])

    ranked = row_numbers(items, [F.col("length"), *map(F.col, order_by)], row_number_col="__rank").select(
        *items.columns, "__rank")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return ranked.mapInArrow(assign, f"{fields}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, *, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and pack all pieces into sequences.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and
    ``offset``. Every sequence is filled from offset 0 without gaps.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "packing")
    token_pieces(documents, tokenizer, capacity, end_id=end_id).write.parquet(path)
    return pack(spark.read.parquet(path), capacity, order_by=["doc_id", "piece"])
