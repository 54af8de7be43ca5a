"""Weights, scores and ranks against a plain count of words and pairs."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

from propspark.llm import resampling
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(WORD, lowered)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_force(documents, target, percent=25):
    count = lambda texts: Counter(zlib.crc32(f.encode()) % 10000 for t in texts for f in features(t)[1])
    corpus, wanted = count(t for _, t in documents), count(target)
    s_all, t_all = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows, able = {}, []
    for i, text in documents:
        n_words, found = features(text)
        weight = sum(gain(zlib.crc32(f.encode()) % 10000) for f in found) // max(1, len(found))
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def result(found):
    return {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found.collect()}


def test_weights_and_ranks_equal_brute_force(spark, documents, prose, odd_texts):
    texts = odd_texts + prose(150, (0, 60), seed=61) + prose(3, (500, 900), seed=62)
    target = [*prose(5, (20, 90), seed=63), None, ""]
    items = spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string")
    found = result(resampling.resample(documents(texts), items))
    assert found == brute_force(list(enumerate(texts, 1)), target)


def test_empty_tables(spark, documents, prose):
    texts = prose(12, (25, 30), seed=64)
    nothing = spark.createDataFrame([], "text string")
    assert resampling.resample(documents(texts).where("false"), nothing).count() == 0
    assert result(resampling.resample(documents(texts), nothing)) == brute_force(list(enumerate(texts, 1)), [])
    assert result(resampling.resample(documents(["too short"]), nothing))[1][3] is None


def test_bracket_widens_until_it_holds_the_cutoff(spark):
    # Most scores are equal, so the first bracket's ends meet in one value.
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 5).otherwise(F.col("id")).alias("score"))
    low, high, above, size = resampling.bracket(rows, 25)
    assert size == 250 and above < size <= rows.where(F.col("score") >= low).count() and low == 5


def test_repeated_ids_compete_like_different_documents(spark, documents, prose):
    a, b = prose(2, (30, 40), seed=65)
    target = spark.createDataFrame([(a,)], "text string")
    found = resampling.resample(documents([(1, a), (1, a), (1, b), (None, b)]), target, percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2] and len(found) == 4
