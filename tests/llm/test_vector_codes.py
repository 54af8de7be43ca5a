"""Vector codes against plain k-means on Python's whole numbers."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from propspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def brute_force(rows, parts, entries, rounds):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(kept[i], p) for i in sorted(kept)[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((apart(cut(v, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        groups = defaultdict(list)
        for v in kept.values():
            for p in range(parts):
                groups[p, nearest(v, p)[1]].append(cut(v, p))
        for (p, k), members in groups.items():
            books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [nearest(v, p) for p in range(parts)] for i, v in kept.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, None, "x") for i, v, label in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("count, entries", [(150, 16), (7, 16)])
def test_codes_equal_brute_force(spark, count, entries):
    draw = random.Random(5)
    vectors = [np.float32([draw.gauss(0, 0.1) for _ in range(12)]).tolist() for _ in range(count)]
    rows = [(3 * i, v, draw.choice([None, 1, 2])) for i, v in enumerate(vectors)]
    rows += [(1, vectors[0], 1), (2, vectors[0], None)]  # equal vectors give equal entries; the lower number wins
    rows += [(4, None, 1), (5, [None] + vectors[0][1:], 1), (7, [math.nan] + vectors[0][1:], 1),
             (8, [-math.inf] + vectors[0][1:], 2)]
    codes = vector_codes.compressed(table(spark, rows), entries=entries, rounds=3)
    expected, books = brute_force(rows, 4, entries, 3)
    found = {r.vec_id: r for r in codes.rows.collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == expected
    assert codes.codebooks.tolist() == books
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += expected.get(i, ("", 0))[1]
    assert all(r.label_error == by_label[r.label] for r in found.values())


def test_bounds_leave_entries_out_and_lose_none():
    rng = np.random.default_rng(3)
    centres = rng.integers(-9000, 9000, (256, 4))
    parts = centres[rng.integers(0, 256, 3000)] + rng.integers(-20, 20, (3000, 4))
    pivots = vector_codes.spread_out(centres, vector_codes.PIVOTS)
    near, error = vector_codes.nearest_entries(
        parts, vector_codes.distances(parts, pivots).astype(np.float32), centres,
        vector_codes.distances(centres, pivots).astype(np.float32))
    exact = ((parts[:, None] - centres[None]) ** 2).sum(2)
    assert (near == exact.argmin(1)).all() and (error == exact.min(1)).all()


def test_no_usable_vector(spark):
    codes = vector_codes.compressed(table(spark, [(1, None, 1)]))
    assert codes.rows.count() == 0 and codes.codebooks.size == 0


def test_vectors_of_several_lengths_are_refused(spark):
    with pytest.raises(Exception, match="one length"):
        vector_codes.compressed(table(spark, [(1, [1.0] * 8, 1), (2, [1.0] * 4, 1)]))
