"""Short codes for embeddings: product quantization on whole numbers.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in a small codebook. Codebooks are fitted by k-means over all
vectors. The search for the nearest entry uses fixed pivots: the distances from
every part to them are computed once and stored. In each round the distances
from the pivots to the entries bound every part-to-entry distance from below
(triangle inequality). Entries with the smallest bounds are evaluated first, and
those whose bound exceeds the best distance found are never evaluated.
Evaluations are exact in integers, so the codes do not depend on the order of
the rows or on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.sources.storage import new_run_dir

SCALE = 1024
PIVOTS = 8
# Entries with the smallest bounds, evaluated before any are left out.
FIRST = 8
# Share of a block's parts from which on an entry is evaluated for all of them.
COMMON = 0.05
# Squared distances of numbers below this size stay exact in doubles, up to 8,192 positions a part.
LARGEST = 1 << 19
BLOCK_ROWS = 4096


class Codes(NamedTuple):
    """``rows``: vec_id, label, code, error and label_error; ``codebooks``: entries by part, entry, position."""

    rows: DataFrame
    codebooks: np.ndarray


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Rows x parts x positions of floor(1024 * x)."""
    lengths = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) != 1 or lengths[0] == 0 or lengths[0] % parts:
        raise ValueError(f"vectors need one length that {parts} divides, not {lengths.tolist()}")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // SCALE} in size")
    return values.astype(np.int64).reshape(len(vectors), parts, -1)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each point to each other one; sums of whole numbers below 2**53 are exact."""
    a, b = points.astype(np.float64), others.astype(np.float64)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of each point to each other one."""
    return np.sqrt(squared_distances(points, others))


def spread_out(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` entries, each the one farthest from those chosen before."""
    chosen = [0]
    nearest = distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    entry_to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each part, the lower one of equals, and its squared distance."""
    n, k = len(parts), len(entries)
    bound = np.zeros((n, k), np.float32)
    for j in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, j, None] - entry_to_pivots[None, :, j]), out=bound)
    # Stored distances are rounded; with this margin a bound never exceeds the distance.
    bound -= 1e-6 * (to_pivots.max() + entry_to_pivots.max())

    def keys(rows: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        apart = parts[rows] - entries[chosen]
        return np.einsum("ij,ij->i", apart, apart) * k + chosen  # ordered by distance, then by number

    first = np.argpartition(bound, min(FIRST, k) - 1, axis=1)[:, :FIRST]
    best = keys(np.repeat(np.arange(n), first.shape[1]), first.ravel()).reshape(n, -1).min(1)
    np.put_along_axis(bound, first, np.inf, axis=1)
    left = bound <= np.sqrt(best // k).astype(np.float32)[:, None] * np.float32(1.000001)
    # Entries that many parts still have to look at are evaluated for the whole block in one product.
    common = np.flatnonzero(left.mean(0) > COMMON)
    if len(common):
        together = squared_distances(parts, entries[common]).astype(np.int64) * k + common
        best = np.minimum(best, together.min(1))
        left[:, common] = False
    rows, chosen = np.nonzero(left)
    if len(rows):
        owners, begins = np.unique(rows, return_index=True)
        best[owners] = np.minimum(best[owners], np.minimum.reduceat(keys(rows, chosen), begins))
    return best % k, best // k


def _stored_blocks(batch: pa.RecordBatch, parts: int, pivots: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        block = batch.slice(start, BLOCK_ROWS)
        values = np.frombuffer(b"".join(block.column("numbers").to_pylist()), np.int32).astype(np.int64)
        apart = np.frombuffer(b"".join(block.column("apart").to_pylist()), np.float32)
        yield block, values.reshape(block.num_rows, parts, -1), apart.reshape(block.num_rows, parts, pivots)


def compressed(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 4, entries: int = 256, rounds: int = 4,
) -> Codes:
    """Fit codebooks to all vectors and give every vector its code.

    Rows whose vector is null or holds null, NaN or infinite components are left
    out. The codebooks start as the parts of the vectors with the smallest ids
    (nulls last, equal ids by vector). ``code`` has two hexadecimal digits per
    part (more above 256 entries), ``error`` is the squared distance between a
    vector and its code, and ``label_error`` the sum over all vectors of equal
    label, nulls together. An entry that no part chooses stays as it is. Vectors
    must have one length; an empty table gives no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    kept = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")
    ).where(F.forall("vector", lambda x: F.abs(x) < float("inf")))  # NaN counts as larger than infinity
    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not start.num_rows:
        rows = kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                           F.lit(0).cast("long").alias("label_error"))
        return Codes(rows, np.zeros((parts, 0, 0), np.int64))
    books = whole_numbers(start.column("vector").combine_chunks(), parts).transpose(1, 0, 2).copy()
    pivots = np.stack([spread_out(book, PIVOTS) for book in books])
    n, n_pivots, width = books.shape[1], pivots.shape[1], books.shape[2]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = whole_numbers(batch.column("vector"), parts)
                apart = np.stack([distances(values[:, p], pivots[p]) for p in range(parts)], 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"),
                     pa.array([v.tobytes() for v in values.astype(np.int32)], pa.binary()),
                     pa.array([a.tobytes() for a in apart.astype(np.float32)], pa.binary())],
                    ["vec_id", "label", "numbers", "apart"])

    folder = new_run_dir(spark, "vector-codes")
    kept.mapInArrow(prepare, f"vec_id {id_type}, label {label_type}, numbers binary, apart binary").write.parquet(
        f"{folder}/parts")
    stored = spark.read.parquet(f"{folder}/parts")

    def assigner(books: np.ndarray):
        to_entries = np.stack([distances(books[p], pivots[p]) for p in range(parts)]).astype(np.float32)

        def assign(values: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = [nearest_entries(values[:, p], apart[:, p], books[p], to_entries[p]) for p in range(parts)]
            return np.stack([f[0] for f in found], 1), sum(f[1] for f in found)

        return assign

    def summed(books: np.ndarray):
        assign = assigner(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(parts * n, np.int64), np.zeros((parts * n, width), np.int64)
            for batch in batches:
                for _, values, apart in _stored_blocks(batch, parts, n_pivots):
                    place = (assign(values, apart)[0] + np.arange(parts) * n).ravel()
                    counts += np.bincount(place, minlength=parts * n)
                    flat = values.reshape(-1, width)
                    for d in range(width):
                        sums[:, d] += np.bincount(place, flat[:, d], parts * n).astype(np.int64)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                ["place", "n", "sums"])

        return add_up

    for _ in range(rounds):
        totals = stored.select("numbers", "apart").mapInArrow(
            summed(books), "place long, n long, sums array<long>").groupBy("place").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[d]) for d in range(width))).alias("sums"))
        books = books.copy()
        for place, count, sums in totals.collect():  # one row per entry
            books[place // n, place % n] = np.array(sums, np.int64) // count

    digits = max(2, len(f"{n - 1:x}"))
    final = assigner(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([f"{i:0{digits}x}" for i in range(n)], object)
        for batch in batches:
            for block, values, apart in _stored_blocks(batch, parts, n_pivots):
                codes, error = final(values, apart)
                yield pa.RecordBatch.from_arrays(
                    [block.column("vec_id"), block.column("label"), pa.array(names[codes].sum(1), pa.string()),
                     pa.array(error)], ["vec_id", "label", "code", "error"])

    stored.mapInArrow(encode, f"vec_id {id_type}, label {label_type}, code string, error long").write.parquet(
        f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    rows = codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).drop("of")
    return Codes(rows, books)
