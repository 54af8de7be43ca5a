"""Benchmark passages against a search by brute force."""

from __future__ import annotations

import re

from propspark.llm import contamination
from propspark.sources.storage import new_run_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items):
    out = {}
    for i, text in enumerate(texts, 1):
        doc, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            n = min(10, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for b in range(len(doc) - n + 1):
                    if doc[b : b + n] == item[a : a + n]:
                        hit.update(range(b, b + n))
                        names.add(name)
        out[i] = (len(doc), len(hit), sorted(names))
    return out


def search(spark, docs, items):
    run = new_run_dir(spark, "test")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    stored = contamination.store_items(benchmark, f"{run}/items")
    return contamination.find_passages(contamination.build_index(docs, f"{run}/index"), stored)


def test_hits_equal_brute_force(spark, documents, prose, odd_texts):
    items = [(f"q{i}", t) for i, t in enumerate(prose(30, (3, 30), vocabulary=400, seed=5))]
    items += [("empty", ""), ("null", None), ("short", "Same TEXT"), ("q1", items[1][1]), ("echo", "tick " * 12)]
    texts = [t for t in odd_texts if not t or len(t) < 1000] + prose(60, (0, 120), vocabulary=6, seed=6)
    texts += [f"{a} {item.upper()}, {a}" for a, (_, item) in zip(prose(25, (0, 40), seed=7), items)]
    texts += ["tick " * 40, " ".join(items[3][1].split()[:9])]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in search(spark, documents(texts), items).collect()}
    assert found == brute_force(texts, items)
    assert sum(hit > 0 for _, hit, _ in found.values()) > 25


def test_near_items_allow_words_out_of_place(spark, documents):
    item = "one two three four five six seven eight nine ten"
    rows = search(spark, documents([item.replace("five", "five more")]), [("a", item)]).collect()
    assert rows[0].n_hit == 0 and rows[0]["items"] == [] and rows[0].near_items == ["a"]


def test_without_items_or_documents(spark, documents):
    docs = documents(["some words", None])
    assert [r.n_hit for r in search(spark, docs, []).collect()] == [0, 0]
    assert search(spark, docs.where("false"), [("a", "some words")]).count() == 0


def test_a_search_reads_no_postings_with_the_index_rows(spark, prose):
    texts = prose(20, (20_000, 20_000), seed=8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index = contamination.build_index(docs, f"{new_run_dir(spark, 'test')}/index")
    assert sum(len(str(row)) for row in index.collect()) < 10_000
    item = " ".join(texts[7].split()[500:510])
    stored = contamination.store_items(
        spark.createDataFrame([("a", item)], "item_id string, text string"), new_run_dir(spark, "test"))
    assert [r.doc_id for r in contamination.find_passages(index, stored).where("n_hit > 0").collect()] == [7]
