"""Join of documents whose word n-grams overlap, through MinHash bands.

Every set of n-grams gets one short signature per band ("tree" below), and equal
signatures lead to the same node. Their length is the longest at which two
documents right at the similarity threshold meet in some band with the target
probability; a formula gives it, whatever the data. Documents that share a node
are then compared exactly on their whole texts.

Texts with equal n-gram sets form one class and are compared once. Large nodes
are compared block against block, and results leave a task as link counts and
component roots per document, never as pairs, so thousands of similar texts
cost comparisons but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.components import connected_components
from propspark.llm.words import LETTERS_AND_DIGITS, slices, split_words, text_column
from propspark.sources.storage import new_run_dir

MIX = np.uint64(0x9E3779B97F4A7C15)
# Documents of one node that are compared with each other or another block at a time.
BLOCK = 512
# N-grams held as one dense matrix slice during comparison.
COLUMNS = 4096


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the n-word sequences of each text.

    A text of fewer than ``n`` words is one sequence; one without words but
    with other characters counts as a single word; an empty text has none.
    """
    texts = text_column(column)
    words = split_words(texts, LETTERS_AND_DIGITS)
    hashed = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)
    each = hashed[words.codes] if len(hashed) else np.zeros(0, np.uint64)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(parts[0]), np.uint64)
        for part in parts:
            total = mixed(total * MIX + part)
        return total

    last = len(each) - n + 1
    grams = joined([each[j : last + j] for j in range(n)]) if last > 0 else each[:0]
    sets = []
    for i, (a, b) in enumerate(zip(words.starts.tolist(), words.starts[1:].tolist())):
        if b - a >= n:
            sets.append(np.unique(grams[a : b - n + 1]))
        elif b > a:
            sets.append(joined([each[j : j + 1] for j in range(a, b)]))
        else:
            text = texts[i].as_py().strip()
            sets.append(pd.util.hash_array(np.array([text] if text else [], object), categorize=False))
    return sets


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 12) -> int:
    """The longest signature at which pairs of similarity ``threshold`` meet in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def forest_keys(shingles: np.ndarray, trees: int, length: int) -> np.ndarray:
    """The node of one n-gram set in every band: a hash of ``length`` minima."""
    seeds = mixed(np.arange(1, trees * length + 1, dtype=np.uint64) * MIX)
    low = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), COLUMNS):
        part = (shingles[start : start + COLUMNS, None] ^ seeds) * (seeds | np.uint64(1))
        low = np.minimum(low, part.min(0))
    key = np.arange(trees, dtype=np.uint64)
    for level in low.reshape(trees, length).T:
        key = mixed(key * MIX + level)
    return key.view(np.int64)


def _signatures(rows: DataFrame, n: int, trees: int, length: int) -> DataFrame:
    """Class (hash of the whole n-gram set) and nodes of each row; both null without n-grams."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), n)
                with np.errstate(over="ignore"):
                    names = [int(mixed(mixed(s).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None for s in sets]
                    keys = [forest_keys(s, trees, length) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), pa.array(names, pa.int64()),
                     pa.array(keys, pa.list_(pa.int64()))], ["row", "id", "class", "keys"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"row long, id {kind}, class long, keys array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of all pairs of sets, as a matrix."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[size[0], both], [both, size[1]]])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    total = np.full((len(sets), len(sets)), float((count == len(sets)).sum()), np.float32)  # common to all
    some = (count > 1) & (count < len(sets))  # an n-gram of one set is common to no pair
    place = np.cumsum(some) - 1
    kept = some[column]
    owner, column = owner[kept], place[column[kept]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    for start in range(0, int(some.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        total += has @ has.T
    return total


def linked(sets: list[np.ndarray], keys: np.ndarray, tree: int, side: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of a node are similar and met in no earlier tree, as a matrix.

    ``side`` tells two blocks apart: if both occur, only pairs across count.
    """
    open_pair = side[:, None] != side if side.min() != side.max() else ~np.eye(len(sets), dtype=bool)
    for earlier in range(tree):
        open_pair &= keys[:, earlier, None] != keys[:, earlier]
    if not open_pair.any():
        return open_pair
    size = np.array([len(s) for s in sets])
    both = overlaps(sets)
    return open_pair & (both >= threshold * (size[:, None] + size - both) - 1e-3)


def local_roots(link: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The smallest name each row is connected to through ``link``."""
    root = names.copy()
    while True:
        new = np.minimum(root, np.where(link, root, np.iinfo(np.int64).max).min(1))
        if (new == root).all():
            return root
        root = new


def similar_documents(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8,
    trees: int = 16, recall: float = 0.998,
) -> DataFrame:
    """Link documents whose sets of ``n``-word sequences have a Jaccard similarity of ``threshold`` or more.

    One row per input row: the id, ``class_id`` (smallest id among all
    documents connected by links), ``n_links`` (documents similar to this one),
    ``group``, which tells classes apart even where ids repeat, and ``row``, a
    hash of id and text. Words are compared without ASCII case and
    punctuation. Empty and null texts link to nothing and keep their own id as
    class.
    """
    spark = documents.sparkSession
    run = new_run_dir(spark, "similarity")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    rows = documents.select(
        F.xxhash64(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    length = prefix_length(threshold, trees, recall)
    signed = stored(_signatures(rows, n, trees, length), "signatures")
    classes = stored(
        signed.where("class IS NOT NULL").groupBy("class").agg(
            F.min("id").alias("id"), F.min("row").alias("row"), F.count("*").alias("copies"),
            F.first("keys").alias("keys")), "classes")

    # Nodes with several classes; of nodes with the same members, the first tree's is kept.
    nodes = classes.select("class", F.posexplode("keys").alias("tree", "key"))
    shared = nodes.groupBy("tree", "key").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("members")).where("n > 1")
    shared = shared.groupBy("n", "members").agg(F.min(F.struct("tree", "key")).alias("node")).select("node.*", "n")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = nodes.join(shared, ["tree", "key"]).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    units = stored(members.select(
        "class", "tree", "block", F.xxhash64("tree", "key", F.least("block", "other"), F.greatest("block", "other")
                                             ).alias("unit")), "units")
    bins = units.count() // BLOCK + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("unit").combine_chunks()
        sets = shingle_sets(table["text"].combine_chunks(), n)
        unit, name, tree, side, copies = (table[c].to_numpy() for c in ("unit", "class", "tree", "block", "copies"))
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, trees)
        edges = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1, append=unit[-1] - 1) != 0).tolist()
        found = []
        for a, b in zip(edges, edges[1:]):
            chosen = a + np.unique(name[a:b], return_index=True)[1]  # a repeated input row occurs twice here
            if len(chosen) > 1:
                link = linked([sets[i] for i in chosen], keys[chosen], int(tree[a]), side[chosen], threshold)
                hit = link.any(1)
                found.append((name[chosen][hit], (link @ copies[chosen])[hit], local_roots(link, name[chosen])[hit]))
        columns = [np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3)]
        return pa.table(dict(zip(("class", "links", "root"), columns)))

    wanted = units.join(classes.drop("id"), "class")
    found = stored(
        wanted.join(rows.select("row", "text"), "row").select(
            "unit", "class", "tree", "block", "copies", "keys", "text", F.pmod("unit", F.lit(bins)).alias("bin"),
        ).groupBy("bin").applyInArrow(compare, "class long, links long, root long"), "links")
    roots = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")), f"{run}/components")
    grouped = classes.select("class", "id", "copies").join(
        found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left").join(
        roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    lowest = grouped.groupBy("root").agg(F.min("id").alias("class_id"))
    result = grouped.join(lowest, "root").select(
        "class", "root", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.join(result, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("group"), "row")
