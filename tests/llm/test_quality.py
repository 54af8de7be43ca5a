"""Quality measures by brute force, and cutoffs against the binomial distribution."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from propspark.llm import quality

SPACE = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_equal_brute_force(spark, documents, prose, odd_texts):
    texts = odd_texts + prose(40, (0, 200), vocabulary=3, seed=21) + prose(20, (15, 60), seed=22)
    texts += ["a line\nb line\na line\n\n \n" * 3, "# * $ %%% <b>" * 9]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r.document.doc_id: r[1:] for r in quality.judged(documents(texts), labels).collect()}
    for i, text in enumerate(texts, 1):
        expected = measures(text)
        assert found[i] == (*expected, not expected[-1]), text and text[:60]  # without labels only base rules reject


def test_cutoffs_follow_the_exact_binomial_bound(spark):
    # Of 2000 good documents per stratum, level 3 rejects 5 in "a" and 15 in "b".
    rows = [("a", 3)] * 5 + [("a", 24)] * 1995 + [("b", 3)] * 15 + [("b", 24)] * 1985 + [("c", 24)] * 50
    good = spark.createDataFrame(rows, "stratum string, level int")
    found = {r.stratum: r.strictest for r in quality.certified_levels(good, 0.01, 0.05).collect()}
    tail = lambda k: sum(math.comb(2000, i) * 0.01**i * 0.99 ** (2000 - i) for i in range(k + 1))
    assert tail(5) <= 0.05 / 3 < tail(15)
    # 50 labels certify nothing alone, so "c" is judged together with "a".
    assert found == {"a": quality.LEVELS - 1, "b": 2, "c": quality.LEVELS - 1}


def test_small_strata_are_judged_together(spark):
    good = spark.createDataFrame([(s, 24) for s in "abcd" for _ in range(100)] + [("e", None)], "stratum string, level int")
    found = {r.stratum: r.strictest for r in quality.certified_levels(good, 0.01, 0.05).collect()}
    assert found == dict.fromkeys("abcde", quality.LEVELS - 1)
    assert quality.certified_levels(good.where("stratum < 'c'"), 0.01, 0.05).count() == 0  # 200 labels are too few


def test_a_small_stratum_keeps_its_own_good_documents(spark):
    # Ten strata whose good documents all pass, and one whose eight good documents every level rejects.
    rows = [(f"s{i}", 24) for i in range(10) for _ in range(200)] + [("odd", 0)] * 8 + [("late", 24)] * 7 + [("late", 9)]
    found = {r.stratum: r.strictest for r in quality.certified_levels(
        spark.createDataFrame(rows, "stratum string, level int"), 0.01, 0.05).collect()}
    assert found == {f"s{i}": quality.LEVELS - 1 for i in range(10)} | {"late": 8}


def test_every_one_of_many_strata_is_judged(spark):
    good = spark.range(1500 * 20).selectExpr("concat('s', id % 1500) AS stratum", "24 AS level")
    assert quality.certified_levels(good, 0.01, 0.05).where(F.col("strictest") == quality.LEVELS - 1).count() == 1500


def test_junk_goes_and_good_texts_stay(spark, documents, prose):
    good = prose(900, (40, 80), vocabulary=2000, seed=23)
    junk = [" ".join(f"{w}#$%" for w in t.split()) for t in prose(50, (40, 80), vocabulary=2000, seed=24)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 901)], "doc_id long, quality int, toxic int")
    kept = {r.document.doc_id: r.kept for r in quality.judged(documents(good + junk), labels).collect()}
    assert all(kept[i] for i in range(1, 901))
    assert not any(kept[i] for i in range(901, 951))


def test_empty_table(spark, documents):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.judged(documents(["x"]).where("false"), labels).count() == 0
