"""Draw the documents that are most like a target collection, with random noise.

Single words and pairs of neighbouring words fall into hash buckets. A bucket's
gain tells how much more frequent it is in the target than in the corpus, and a
document's weight is the mean gain of its words and pairs, looked up in one
array. Gumbel noise makes the highest scores a weighted draw without
replacement. A quantile sketch brackets the score of the last drawn document;
exact counts outside prove or widen the bracket, and the cutoff is found by
ordering the rows in the bracket only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.words import LETTERS_AND_DIGITS, slices, split_words, text_column
from propspark.operators.ranking import row_numbers
from propspark.sources.storage import new_run_dir

BUCKETS = 10_000
# Distance of the first bracket's ends from the wanted quantile, and the sketch's accuracy (its error is 1 / accuracy).
FIRST_REACH = 0.0005
SKETCH_ACCURACY = 10_000


def hashed_features(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, buckets of each word with the next one, and where each text's words start.

    The last word of a text has no next one; its second bucket is ``buckets``.
    """
    words = split_words(text_column(texts), LETTERS_AND_DIGITS)
    names = [w.encode() for w in words.distinct.to_pylist()]
    single = np.fromiter(map(zlib.crc32, names), np.uint32, len(names))
    # The checksum of a pair goes on from that of its first word and the space.
    spaced = np.fromiter((zlib.crc32(b" ", int(c)) for c in single), np.uint32, len(names))
    pairs = np.full(len(words.codes), buckets, np.int64)
    if len(pairs) > 1:
        follower = np.array(names, object)[words.codes[1:]]
        checksums = np.fromiter(
            map(zlib.crc32, follower.tolist(), spaced[words.codes[:-1]].tolist()), np.uint32, len(follower))
        pairs[:-1] = checksums % buckets
        ends = words.starts[1:][np.diff(words.starts) > 0] - 1
        pairs[ends] = buckets
    return (single % buckets).astype(np.int64)[words.codes], pairs, words.starts


def bucket_counts(rows: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for part in slices(batch, text_col):
                words, pairs, _ = hashed_features(part.column(text_col), buckets)
                total += np.bincount(words, minlength=buckets + 1) + np.bincount(pairs, minlength=buckets + 1)
        used = np.flatnonzero(total[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = rows.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, both smoothed."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
         for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: object) -> int:
    """Thousandths of a Gumbel draw that depends only on the seed and the id (null: empty)."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(rows: DataFrame, gains: np.ndarray, seed: int, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    buckets = len(gains)
    looked_up = np.append(gains, 0)  # a missing pair adds nothing

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                words, pairs, starts = hashed_features(part.column(text_col), buckets)
                running = np.concatenate([[0], np.cumsum(looked_up[words] + looked_up[pairs])])
                n_words = np.diff(starts)
                n_features = n_words + np.maximum(n_words - 1, 0)
                weight = (running[starts[1:]] - running[starts[:-1]]) // np.maximum(n_features, 1)
                drawn = np.array([noise(seed, i) for i in part.column(id_col).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), *map(pa.array, (n_words, n_features, weight, weight + drawn))],
                    ["doc_id", "n_words", "n_features", "weight", "score"])

    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.select(id_col, text_col).mapInArrow(
        score, f"doc_id {id_type}, n_words long, n_features long, weight long, score long")


def bracket(rows: DataFrame, percent: int) -> tuple[int, int, int, int] | None:
    """Scores around that of the last drawn row: lowest, highest, rows above the highest, and rows to draw."""
    share = 1 - percent / 100
    reaches = [FIRST_REACH * 8**i for i in range(4)]
    ends = [min(1.0, max(0.0, share + side * reach)) for reach in reaches for side in (-1, 1)]
    found = rows.agg(
        F.count("*").alias("n"), F.min("score").alias("least"), F.max("score").alias("most"),
        F.percentile_approx("score", ends, SKETCH_ACCURACY).alias("ends")).first()
    size = percent * found["n"] // 100
    if not size:
        return None
    for low, high in [*zip(found["ends"][::2], found["ends"][1::2]), (found["least"], found["most"])]:
        counted = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if counted[0] < size <= counted[1]:
            break
    return low, high, counted[0], size


def resample(
    documents: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score every document and rank the ``percent`` of those with ``least_words`` words that are drawn.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 is the highest score, ties to the smaller id; null if not
    drawn), one row per document. Null and empty texts have no words and weight
    0. A null id comes before all others among equal scores. Rows that repeat an
    id compete like different documents. Without documents the result is empty;
    an empty target still gives every document a defined weight.
    """
    gains = bucket_gains(bucket_counts(documents, text_col), bucket_counts(target, text_col))
    path = f"{new_run_dir(documents.sparkSession, 'resampling')}/scores"
    scored(documents, gains, seed, id_col=id_col, text_col=text_col).write.parquet(path)
    rows = documents.sparkSession.read.parquet(path)
    able = F.col("n_words") >= least_words
    found = bracket(rows.where(able), percent)
    if found is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    low, high, above, size = found
    inside = able & F.col("score").between(low, high)

    def ranked(part: DataFrame, before: int) -> DataFrame:
        order = [F.col("score").desc(), F.col("doc_id").asc()]
        place = F.col("row_number") + before
        return row_numbers(part, order).select(*rows.columns, F.when(place <= size, place).cast("long").alias("rank"))

    others = rows.where(~able | (F.col("score") < low)).withColumn("rank", F.lit(None).cast("long"))
    return ranked(rows.where(able & (F.col("score") > high)), 0).unionByName(
        ranked(rows.where(inside), above)).unionByName(others)
