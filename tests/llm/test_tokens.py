"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propspark.llm import packing, token_counts, token_files
from propspark.llm.tokens import encoder, tokenizer_path
from propspark.sources.storage import new_run_dir

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@lru_cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def texts(prose, odd_texts):
    return odd_texts + prose(40, (1, 3000), seed=3)


def test_counts_equal_the_library(documents, texts):
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(texts), tokenizer_path(BYTES)).collect()}
    for i, text in enumerate(texts, 1):
        n = len(reference_ids(BYTES, text))
        assert found[i][:] == (i, len((text or "").encode()), n, n > 512), text and text[:40]


@settings(deadline=None)  # the first call loads the vocabulary
@given(st.text(max_size=60))
def test_ids_of_any_text_equal_the_library(text):
    ids, _ = encoder(tokenizer_path(WORDS)).encode(pa.array([text]))
    assert ids.tolist() == reference_ids(WORDS, text)


def test_token_files_give_back_all_ids_in_order(spark, documents, texts):
    files = token_files.write_token_files(
        documents(texts), tokenizer_path(WORDS), new_run_dir(spark, "test"), end_id=1)
    rows = sorted(token_files.read_token_files(spark, files).collect())
    start = 0
    for row, (i, text) in zip(rows, enumerate(texts, 1), strict=True):
        ids = [*reference_ids(WORDS, text), 1]
        assert row[:] == (i, start, len(ids), crc(ids))
        start += len(ids)


def test_texts_without_spaces_are_counted_but_not_kept(documents):
    texts = [chr(0x4E00 + i) * 9 + "日本語のテキスト" * 400 for i in range(20)] + ["Zm9vYmFy" * 3000, "a " * 50]
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(texts), tokenizer_path(BYTES)).collect()}
    assert found == {i: len(reference_ids(BYTES, t)) for i, t in enumerate(texts, 1)}
    assert token_counts.frequent_words(documents(texts), "text", 5000, 50_000) == ["a"]
    coder = encoder(tokenizer_path(WORDS))
    ids, _ = coder.encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in reference_ids(WORDS, t)]
    assert max(map(len, coder.known)) <= 64


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50))
def test_variable_length_values_round_trip(values):
    control, data = token_files.pack_values(np.array(values, np.uint32))
    assert token_files.unpack_values(control, data, len(values)).tolist() == values


def test_packing_places_every_token_once(documents, texts):
    rows = packing.pack_documents(documents(texts), tokenizer_path(WORDS)).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    total = 0
    for i, text in enumerate(texts, 1):
        ids = [*reference_ids(WORDS, text), 1]
        total += len(ids)
        cut = [ids[a : a + 4096] for a in range(0, len(ids), 4096)]
        assert sorted(pieces[i]) == [(k, 4096 * k, len(c), crc(c)) for k, c in enumerate(cut)]
    assert len(sequences) <= -(-total // 4096) + 1


@pytest.mark.parametrize("seed", range(5))
def test_plan_is_near_the_lower_bound(seed):
    draw = np.random.default_rng(seed)
    length = np.minimum(4096, draw.lognormal(6, 1, 20_000).astype(int) + 1)
    count = np.bincount(length, minlength=4097)
    plan, sequences = packing.packing_plan(count)
    assert sequences <= 1.002 * length.sum() / 4096 + 1
    assert len(plan) < 100_000


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).where("false")
    assert token_counts.count_tokens(none, tokenizer_path(BYTES)).count() == 0
    assert packing.pack_documents(none, tokenizer_path(WORDS)).count() == 0
    files = token_files.write_token_files(none, tokenizer_path(WORDS), new_run_dir(spark, "test"), end_id=1)
    assert token_files.read_token_files(spark, files).count() == 0
