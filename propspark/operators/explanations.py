"""Exact Shapley values of boosted-tree scores, from the trees' paths.

A leaf contributes its value to the log-odds if a row meets the path's condition
on every feature. With a feature unknown, the share of training rows that took
the path's branches stands in for its condition. So the values that a part of a tree
adds depend only on which conditions lead a row to that part and on its splits. One
table per part, made once, answers all rows: a row is looked up instead of
being followed to every leaf. The tables grow with the model, not with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.operators.encoding import MODEL_FEATURES
from propspark.operators.modeling import input_names

QUESTIONS_PER_PART = 9  # a table has a line for each combination of answers
ROWS_AT_ONCE = 4096


class Part(NamedTuple):
    """A subtree: yes-or-no questions to a row, and the values for each combination of answers."""

    feature: np.ndarray
    above: np.ndarray  # the answer is yes if above < value <= upto
    upto: np.ndarray
    table: np.ndarray  # answers, as bits x inputs


def tree_parts(nodes: list, weights: list[float], inputs: int) -> tuple[float, list[Part]]:
    """The log-odds with nothing known, and the parts of all trees.

    ``nodes`` are the rows (treeID, nodeData) in which MLlib stores trees.
    """
    trees: dict[int, dict] = {}
    for tree, node in nodes:
        trees.setdefault(tree, {})[node["id"]] = node
    base, parts = 0.0, []
    for tree, of in sorted(trees.items()):
        # With each node, per feature asked on the way there: its interval, and the share of training rows that took the branches.
        open_nodes = [(of[0], {})]
        while open_nodes:
            node, path = open_nodes.pop()
            splits = splits_below(of, node, QUESTIONS_PER_PART - len(path))
            if splits is None:
                open_nodes += [(child, path | {f: (*interval, share)}) for child, f, interval, share in branches(of, node, path)]
                continue
            questions = [(f, above, upto) for f, (above, upto, _) in path.items()]
            questions += [(s["split"]["featureIndex"], s["split"]["leftCategoriesOrThreshold"][0], math.inf) for s in splits]
            answers = (np.arange(1 << len(questions))[:, None] >> np.arange(len(questions))) & 1 == 1
            table = np.zeros((len(answers), inputs))
            number = {s["id"]: len(path) + i for i, s in enumerate(splits)}
            below = [(node, path, {f: answers[:, i] for i, f in enumerate(path)})]
            while below:
                at, way, holds = below.pop()
                if at["leftChild"] >= 0:
                    yes = answers[:, number[at["id"]]]
                    for (child, f, interval, share), taken in zip(branches(of, at, way), (~yes, yes)):
                        below.append((child, way | {f: (*interval, share)}, holds | {f: holds[f] & taken if f in holds else taken}))
                    continue
                value = 2 * weights[tree] * at["prediction"]  # twice the sum of the trees is the log-odds
                shares = np.array([way[f][2] for f in way])
                base += value * shares.prod()
                if way:
                    case = sum(holds[f].astype(int) << i for i, f in enumerate(way))
                    table[:, list(way)] += shapley_table(shares, value)[case]
            if questions:
                parts.append(Part(*map(np.array, zip(*questions)), table))
    return base, parts


def splits_below(of: dict, node: dict, most: int) -> list | None:
    """The splits of the subtree at ``node``, or None if there are more than ``most``; a leaf has none."""
    found, open_nodes = [], [node]
    while open_nodes:
        node = open_nodes.pop()
        if node["leftChild"] >= 0:
            found.append(node)
            if len(found) > most:
                return None
            open_nodes += [of[node["leftChild"]], of[node["rightChild"]]]
    return found


def branches(of: dict, node: dict, path: dict) -> list[tuple]:
    """(child, feature asked, its interval, share of training rows) for the left and the right child."""
    feature, (cut,) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
    above, upto, share = path.get(feature, (-math.inf, math.inf, 1.0))
    left, right = of[node["leftChild"]], of[node["rightChild"]]
    return [(left, feature, (above, min(upto, cut)), share * left["rawCount"] / node["rawCount"]),
            (right, feature, (max(above, cut), upto), share * right["rawCount"] / node["rawCount"])]


def shapley_table(share: np.ndarray, value: float) -> np.ndarray:
    """Cases x features: each feature's value for one leaf when the conditions in the case's bits hold."""
    m = len(share)
    holds = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    order = np.array([math.factorial(s) * math.factorial(m - 1 - s) / math.factorial(m) for s in range(m)])
    table = np.empty((1 << m, m))
    for f in range(m):
        # Coefficient s sums, over all sets of s known features, the product of what the others' shares leave.
        sums = np.zeros((1 << m, m))
        sums[:, 0] = 1
        for g in range(m):
            if g != f:
                known = sums[:, :-1] * holds[:, g, None]
                sums *= share[g]
                sums[:, 1:] += known
        table[:, f] = value * (holds[:, f] - share[f]) * (sums * order).sum(1)
    return table


def shapley_values(parts: list[Part], rows: np.ndarray) -> np.ndarray:
    """Rows x features: how much each feature adds to the log-odds of each row."""
    total = np.zeros(rows.shape)
    for first in range(0, len(rows), ROWS_AT_ONCE):
        columns, sums = np.ascontiguousarray(rows[first : first + ROWS_AT_ONCE].T), total[first : first + ROWS_AT_ONCE]
        for part in parts:
            case = np.zeros(len(sums), np.min_scalar_type(len(part.table) - 1))
            for i, (f, above, upto) in enumerate(zip(part.feature.tolist(), part.above.tolist(), part.upto.tolist())):
                yes = columns[f] > above
                if upto < math.inf:
                    yes &= columns[f] <= upto
                case |= yes * case.dtype.type(1 << i)
            sums += part.table.take(case, 0, mode="clip")
    return total


def explained_scores(model: PipelineModel, features: DataFrame, folder: str) -> DataFrame:
    """customer_id, propensity_score, base_value and contributions of every feature row.

    ``base_value`` is the log-odds with nothing known; adding a row's
    contributions gives the log-odds of its score. ``folder`` is a new folder for
    the classifier's nodes.
    """
    classifier = model.stages[-1]
    classifier.write().save(folder)
    nodes = features.sparkSession.read.parquet(f"{folder}/data").select("treeID", "nodeData").collect()  # the model's size
    names = input_names(model)
    base, parts = tree_parts(nodes, classifier.treeWeights, len(names))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("inputs").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(names))
            values = pa.array(shapley_values(parts, rows).ravel())
            offsets = pa.array(np.arange(0, len(rows) * len(names) + 1, len(names), dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("customer_id"), batch.column("propensity_score"), pa.ListArray.from_arrays(offsets, values)],
                ["customer_id", "propensity_score", "shares"])

    scored = model.transform(features).select(
        "customer_id", vector_to_array("probability")[1].alias("propensity_score"),
        vector_to_array(MODEL_FEATURES).alias("inputs"))
    shares = scored.mapInArrow(explain, "customer_id string, propensity_score double, shares array<double>")
    return shares.select("customer_id", "propensity_score", F.lit(float(base)).alias("base_value"),
                         F.map_from_arrays(F.array(*map(F.lit, names)), "shares").alias("contributions"))
