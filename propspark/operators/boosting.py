"""Boosted classification trees for many rows, learned from packed rows.

The method is that of MLlib's ``GBTClassifier``, and the fitted model is one of
MLlib's. Only the summing is done differently: each input is cut into 32 bins
once, and two bins share a 16-bit number, so that a task sums thousands of rows
per array operation. For every tree level, tasks sum their rows by node and bin,
and the driver finds the best splits in the sums; of many tasks, the sums are first
added up on the executors. Several models learn from the same rows in the same passes.

Slopes of the loss are summed as whole numbers, so the same rows give the same
trees in whatever order they come.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from propspark.sources.storage import Workspace, remove_own

if TYPE_CHECKING:
    from propspark.operators.modeling import TreeParams

BINS = 32
ROWS_FOR_CUTS = 10_000  # as many as MLlib looks at to place its candidate splits
BLOCK_ROWS = 1 << 15
TASKS_TO_DRIVER = 16  # the sums of more tasks are added up on the executors first
TREES_PER_CHECKPOINT = 10
LEVELS_AT_ONCE = 5  # whose nodes are few enough to compare all rows with each
NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")


class Block(NamedTuple):
    """Some thousand training rows."""

    codes: np.ndarray  # pairs of inputs x rows: 32 * bin of the first + bin of the second
    labels: np.ndarray  # -1 or 1
    margins: dict[int, np.ndarray]  # per model: half of the log-odds so far


@dataclass
class Tree:
    """Nodes by number; children follow their parent. A leaf is its own left child."""

    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [BINS])
    left: list[int] = field(default_factory=lambda: [0])
    rows: list[float] = field(default_factory=lambda: [0.0])
    total: list[float] = field(default_factory=lambda: [0.0])
    gain: list[float] = field(default_factory=lambda: [-1.0])
    growing: list[int] = field(default_factory=lambda: [0])
    depth: int = 0

    def grow(self, splits: np.ndarray) -> None:
        """Split the growing nodes, one row of ``best_splits`` each; the others stay leaves."""
        nodes, self.growing = self.growing, []
        for node, (gain, feature, cut, left_rows, left_total, rows, total) in zip(nodes, splits.tolist()):
            self.rows[node], self.total[node] = rows, total
            if gain <= 0:
                continue
            first = len(self.left)
            self.feature[node], self.cut[node], self.left[node], self.gain[node] = int(feature), int(cut), first, gain
            self.feature += [0, 0]
            self.cut += [BINS, BINS]
            self.left += [first, first + 1]
            self.rows += [left_rows, rows - left_rows]
            self.total += [left_total, total - left_total]
            self.gain += [-1.0, -1.0]
            self.growing += [first, first + 1]
        self.depth += 1

    def values(self) -> np.ndarray:
        return np.array(self.total) / np.array(self.rows)

    def look_up(self, of_node: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """For each row, the entry of ``of_node`` for the node that the row has reached."""
        # Near the root, comparing all rows at once per node is faster than looking up each row's node.
        # Rows that go left keep their place, those that go right get a new one.
        place, node_at, todo = np.zeros(codes.shape[1], np.uint8), [0], [0]
        for _ in range(min(self.depth, LEVELS_AT_ONCE)):
            split, todo = [at for at in todo if self.left[node_at[at]] != node_at[at]], []
            for at in split:
                node, new = node_at[at], len(node_at)
                pair, second = divmod(self.feature[node], 2)
                above = codes[pair] & (BINS - 1) > self.cut[node] if second else codes[pair] >= (self.cut[node] + 1) * BINS
                np.maximum(place, (above & (place == at)) * np.uint8(new), out=place)
                node_at[at] = self.left[node]
                node_at.append(self.left[node] + 1)
                todo += [at, new]
        if self.depth <= LEVELS_AT_ONCE:
            return of_node[node_at].take(place, mode="clip")
        node = np.array(node_at).take(place)
        feature, cut, left = np.array(self.feature), np.array(self.cut, np.uint16), np.array(self.left)
        rows, flat = np.arange(codes.shape[1]), codes.ravel()
        begin, shift = (feature >> 1) * len(rows), np.where(feature & 1, 0, 5).astype(np.uint16)
        for _ in range(LEVELS_AT_ONCE, self.depth):
            bins = flat.take(begin.take(node) + rows) >> shift.take(node) & (BINS - 1)
            node = left.take(node) + (bins > cut.take(node))
        return of_node.take(node)


def candidate_cuts(values: np.ndarray) -> np.ndarray:
    """At most 31 cuts between the distinct values, with about equally many values between them."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = distinct[:-1] / 2 + distinct[1:] / 2
    if len(middles) < BINS:
        return middles
    cuts, stride = [], len(values) / BINS
    target, seen = stride, np.cumsum(counts).tolist()
    for i, middle in enumerate(middles.tolist()):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            cuts.append(middle)
            target += stride
    return np.array(cuts[: BINS - 1])


def packed_rows(encoded: DataFrame, cuts: list[np.ndarray], models: Iterable[int]) -> RDD:
    """The (inputs, label) rows as blocks of bins, in the partitions they are in."""
    names = list(models)

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        inputs = table["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, len(cuts))
        bins = np.zeros((len(cuts) + len(cuts) % 2, len(inputs)), np.uint16)
        for i, of in enumerate(cuts):
            bins[i] = np.searchsorted(of, inputs[:, i])
        labels = np.where(table["label"].to_numpy() > 0, 1, -1).astype(np.int8)
        return pa.RecordBatch.from_pydict({"codes": [(bins[::2] * BINS + bins[1::2]).tobytes()], "labels": [labels.tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                yield packed(held)
                held, rows = [], 0
        if held:
            yield packed(held)

    def block(row) -> Block:
        labels = np.frombuffer(row.labels, np.int8)
        return Block(np.frombuffer(row.codes, np.uint16).reshape(-1, len(labels)), labels,
                     {k: np.zeros(len(labels)) for k in names})

    return encoded.mapInArrow(pack, "codes binary, labels binary").rdd.map(block)


def slopes(labels: np.ndarray, margin: np.ndarray, first: bool) -> np.ndarray:
    """What the next tree learns: the labels at first, then the falling slope of the log loss."""
    with np.errstate(over="ignore"):
        return labels.astype(float) if first else 4.0 * labels / (1.0 + np.exp(2.0 * labels * margin))


def node_sums(codes: np.ndarray, slot: np.ndarray, weights: np.ndarray, slots: int) -> np.ndarray:
    """(row count, sum of weights) x slots x pairs of inputs x codes."""
    sums = np.empty((2, slots, len(codes), BINS**2))
    base = slot.astype(np.uint16 if slots * BINS**2 <= 1 << 16 else np.intp) * BINS**2
    for pair, code in enumerate(codes):
        cell = (base + code).astype(np.intp, copy=False)
        for i, of in enumerate((None, weights)):
            sums[i, :, pair] = np.bincount(cell, of, slots * BINS**2).reshape(slots, -1)
    return sums


def by_input(sums: np.ndarray) -> np.ndarray:
    """The sums of ``node_sums`` per input and bin in place of pairs and codes."""
    cells = sums.reshape(*sums.shape[:3], BINS, BINS)
    return np.stack([cells.sum(4), cells.sum(3)], 3).reshape(*sums.shape[:2], -1, BINS)


def best_splits(sums: np.ndarray, scale: float) -> np.ndarray:
    """Per slot: gain, input, cut, rows and sum on the left, rows and sum in all."""
    below = sums.cumsum(3)
    below[1] /= scale
    (rows, total), (left_rows, left_total) = below[:, :, :1, -1:], below[..., :-1]
    right_rows = rows - left_rows
    before = total**2 / rows
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_total**2 / left_rows + (total - left_total) ** 2 / right_rows - before
    # Splits that leave a side empty, or gain no more than rounding does, are none.
    gain = np.where((left_rows > 0) & (right_rows > 0) & (gain > 1e-13 * before), gain / rows, 0.0).reshape(len(rows), -1)
    best, slot = gain.argmax(1), np.arange(len(gain))
    return np.column_stack([
        gain[slot, best], best // (BINS - 1), best % (BINS - 1), left_rows.reshape(gain.shape)[slot, best],
        left_total.reshape(gain.shape)[slot, best], rows.ravel(), total.ravel()])


def grow_level(blocks: RDD, trees: Mapping[int, Tree], parents: dict[int, np.ndarray], first: bool, scale: float) -> None:
    """Split the growing nodes of all trees, in one pass over the rows.

    Of two children only the smaller is summed: the other has the rest of the sums
    of its parent, which ``parents`` keeps from level to level.
    """
    right, asked = {}, {}
    for k, tree in trees.items():
        growing = np.array(tree.growing)
        if tree.depth:
            rows = np.array(tree.rows)[growing]
            right[k] = (rows[1::2] < rows[::2]).astype(int)
            growing = growing[::2] + right[k]
        asked[k] = growing

    def summed(part: Iterator[Block]) -> Iterator[dict[int, np.ndarray]]:
        sums: dict[int, np.ndarray] = {}
        for codes, labels, margins in part:
            for k, tree in trees.items():
                slots, margin = len(asked[k]), margins[k]
                slot_of = np.full(len(tree.left), slots, np.min_scalar_type(slots))
                slot_of[asked[k]] = np.arange(slots)
                slot, of, label = tree.look_up(slot_of, codes), codes, labels
                if tree.depth:
                    chosen = np.flatnonzero(slot < slots)
                    slot, of, label, margin = (a.take(chosen, -1, mode="clip") for a in (slot, of, label, margin))
                found = node_sums(of, slot, np.rint(slopes(label, margin, first) * scale), slots)
                if k in sums:
                    sums[k] += found
                else:
                    sums[k] = found
        if sums:
            yield {k: by_input(of) for k, of in sums.items()}

    def added(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        return {k: a[k] + b[k] for k in a}

    depth = 1 if blocks.getNumPartitions() <= TASKS_TO_DRIVER else 2
    for k, sums in blocks.mapPartitions(summed).treeReduce(added, depth).items():
        if k in right:
            pairs, place = np.empty((2, len(asked[k]), 2, *sums.shape[2:])), np.arange(len(asked[k]))
            pairs[:, place, right[k]], pairs[:, place, 1 - right[k]] = sums, parents[k] - sums
            sums = pairs.reshape(2, -1, *sums.shape[2:])
        splits = best_splits(sums, scale)
        trees[k].grow(splits)
        parents[k] = sums[:, splits[:, 0] > 0]


def with_trees(blocks: RDD, trees: Mapping[int, Tree], weights: Mapping[int, float]) -> RDD:
    """Add one tree per model to the margins; models without a tree are finished."""

    def add(block: Block) -> Block:
        return block._replace(margins={
            k: block.margins[k] + weights[k] * tree.look_up(tree.values(), block.codes) for k, tree in trees.items()})

    return blocks.map(add)


def fit_boosted_trees(encoded: DataFrame, inputs: str, label: str,
                      settings: Mapping[int, TreeParams]) -> dict[int, GBTClassificationModel]:
    """Fit one classifier per entry of ``settings`` on vectors ``inputs`` and 0/1 ``label``."""
    spark = encoded.sparkSession
    rows = encoded.select(vector_to_array(inputs).alias("inputs"), encoded[label].cast("double").alias("label"))
    count = rows.count()
    if not count:
        raise ValueError("no complete rows to learn from")
    seed = min(p.seed for p in settings.values())
    some = rows if count <= ROWS_FOR_CUTS else rows.sample(ROWS_FOR_CUTS / count, seed)
    looked_at = np.array([r[0] for r in some.select("inputs").collect()])  # about ROWS_FOR_CUTS rows
    cuts = [candidate_cuts(column) for column in looked_at.T]
    scale = 2.0 ** (50 - math.ceil(math.log2(count + 1)))  # sums of whole numbers stay below 2**53

    blocks = packed_rows(rows, cuts, settings).persist(StorageLevel.MEMORY_AND_DISK)
    fitted: dict[int, list[Tree]] = {k: [] for k in settings}
    older, saved = None, None
    for n in range(max(p.n_estimators for p in settings.values())):
        trees = {k: Tree() for k, p in settings.items() if n < p.n_estimators}
        parents: dict[int, np.ndarray] = {}
        while growing := {k: t for k, t in trees.items() if t.growing and t.depth < settings[k].max_depth}:
            grow_level(blocks, growing, parents, n == 0, scale)
            if older is not None:  # the first pass has stored the new margins
                older.unpersist()
                older = None
                if blocks.getCheckpointFile():
                    if saved:
                        remove_own(spark, saved)
                    saved = blocks.getCheckpointFile()
        for k, tree in trees.items():
            fitted[k].append(tree)
        going_on = {k: t for k, t in trees.items() if n + 1 < settings[k].n_estimators}
        if going_on:
            older, blocks = blocks, with_trees(
                blocks, going_on, {k: settings[k].learning_rate if n else 1.0 for k in going_on}
            ).persist(StorageLevel.MEMORY_AND_DISK)
            if (n + 1) % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    blocks.unpersist()
    if saved:
        remove_own(spark, saved)
    with ThreadPoolExecutor(len(fitted)) as pool:  # a few small files each
        models = pool.map(lambda k: as_classifier(spark, fitted[k], cuts, inputs, label, settings[k]), fitted)
        return dict(zip(fitted, models))


def as_classifier(spark: SparkSession, trees: list[Tree], cuts: list[np.ndarray], inputs: str, label: str,
                  params: TreeParams) -> GBTClassificationModel:
    """The trees as MLlib's model, by way of the files in which MLlib stores one.

    Sums of squares, which neither scores nor importances need, are not known.
    """
    def described(of: str, **more) -> str:
        columns = {"featuresCol": inputs, "labelCol": label, "maxDepth": params.max_depth, "seed": params.seed,
                   "impurity": "variance"}
        return json.dumps({
            "class": f"org.apache.spark.ml.{of}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
            "uid": f"{of.rsplit('.')[-1]}_{uuid.uuid4().hex[:12]}", "paramMap": columns | more.pop("params", {}),
            "defaultParamMap": {}} | more)

    nodes = []
    for number, tree in enumerate(trees):
        for node, value in enumerate(tree.values().tolist()):
            count, left, feature = tree.rows[node], tree.left[node], tree.feature[node]
            split = (-1, -1, (-1, [], -1)) if left == node else (
                left, left + 1, (feature, [float(cuts[feature][tree.cut[node]])], -1))
            nodes.append((number, (node, value, math.nan, [count, tree.total[node], math.nan], int(count), tree.gain[node], *split)))
    folder = f"{Workspace.fresh(spark, 'classifiers').root}/classifier"
    about = described("classification.GBTClassificationModel", numFeatures=len(cuts), numTrees=len(trees),
                      params={"maxIter": params.n_estimators, "stepSize": params.learning_rate})
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{folder}/data")
    spark.createDataFrame(
        [(i, described("regression.DecisionTreeRegressionModel"), params.learning_rate if i else 1.0) for i in range(len(trees))],
        "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    return GBTClassificationModel.load(folder)
