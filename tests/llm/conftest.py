"""Small document tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id string, row string, length string, n_words string"
ODD_TEXTS = [
    None, "", " \t\n", "!?", "one", "Ünï çødé — 日本語 text 👩‍👩‍👧   x", "a\x00b", "same text here", "same text here",
    "<|endoftext|> inside </s> a text", "İstanbul ΑΣ ﬁne é", "word " * 30_000, "tail  \n\n spaces   ",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts (ids from 1) or (id, text) pairs; other columns clash with internal names."""

    def make(texts, langs=("en",)):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
        rows = [(i, t, langs[k % len(langs)], "web", "x", None, "z", "") for k, (i, t) in enumerate(pairs)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def prose():
    """Random texts over a small vocabulary, the same on every run."""

    def make(n, words, vocabulary=200, seed=1):
        draw = random.Random(seed)
        names = ["".join(draw.choices("aeioubcdfgklmnprst", k=draw.randint(2, 9))) for _ in range(vocabulary)]
        return [" ".join(draw.choices(names, k=draw.randint(*words))) for _ in range(n)]

    return make
