"""Token counts of documents through a broadcast table of frequent words.

Counting needs no token ids to travel: each task looks its words up in a
compact broadcast table of frequent words' token counts, then in its worker's
cache, and encodes only what neither holds. No word is ever shuffled; the
table is built from per-task summaries of bounded size that cover all rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.tokens import CACHE_WORDS, LONGEST_KEPT, WHITE_SPACE, encoder, special_rows
from propspark.llm.words import slices, split_words, text_column

# A word with the white space before it: the tokenizer always splits after a word.
SPACED_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_counts: dict[str, dict[str, int]] = {}


def frequent_words(documents: DataFrame, text_col: str, per_task: int, size: int) -> list[str]:
    """The most frequent words of the whole corpus, most frequent first.

    Each task reports at most ``per_task`` words of up to ``LONGEST_KEPT`` bytes
    with their counts. A word that a task leaves out only costs speed: counts of
    tokens stay exact.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, text_col):
                words = split_words(text_column(part.column(text_col)))
                count = np.bincount(words.codes, minlength=len(words.distinct))
                count[pc.binary_length(words.distinct).to_numpy(zero_copy_only=False) > LONGEST_KEPT] = 0
                top = np.argsort(-count, kind="stable")[: min(per_task, np.count_nonzero(count))]
                seen.update(dict(zip(words.distinct.take(pa.array(top)).to_pylist(), count[top].tolist())))
                if len(seen) > 4 * per_task:
                    seen = Counter(dict(seen.most_common(per_task)))
        top = seen.most_common(per_task)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    summed = documents.select(text_col).mapInArrow(summarise, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))
    return [r.word for r in summed.orderBy(F.desc("n"), "word").limit(size).collect()]


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
    table_size: int = 50_000,
    per_task: int = 5_000,
) -> DataFrame:
    """Count each text's UTF-8 bytes and tokens, without begin or end tokens.

    ``tokenizer`` is a byte-level file of the tokenizers library. One row per
    input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens). A null text counts as empty; ids may be null or repeat;
    other columns are ignored.
    """
    spark = documents.sparkSession
    coder = encoder(tokenizer)
    words = [" " + w for w in frequent_words(documents, text_col, per_task, table_size)]
    # At most table_size words of bounded length: some megabytes.
    table = spark.sparkContext.broadcast(
        (pa.array(words, pa.string()), np.array([len(coder.ids(w)) for w in words] + [0], np.int64)))

    def per_word(distinct: pa.Array) -> np.ndarray:
        frequent, tokens = table.value
        found = pc.fill_null(pc.index_in(distinct, frequent), len(frequent)).to_numpy()
        n = tokens[found]
        missed = np.flatnonzero(found == len(frequent))
        cache = _counts.setdefault(tokenizer, {})
        if len(cache) > CACHE_WORDS:
            cache.clear()
        ids = encoder(tokenizer).ids
        for i, word in zip(missed.tolist(), distinct.take(pa.array(missed)).to_numpy(zero_copy_only=False).tolist()):
            have = cache.get(word)
            if have is None:
                have = len(ids(word))
                if len(word) <= LONGEST_KEPT:
                    cache[word] = have
            n[i] = have
        return n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = text_column(part.column(text_col))
                spaced = [SPACED_WORD.findall(t) for t in texts.to_pylist()]
                owner = np.repeat(np.arange(len(spaced)), [len(s) for s in spaced])
                coded = pa.array([w for s in spaced for w in s], pa.string()).dictionary_encode()
                each = per_word(coded.dictionary)[coded.indices.to_numpy()]
                n = np.bincount(owner, weights=each, minlength=len(spaced)).astype(np.int64)
                coder = encoder(tokenizer)
                for i in special_rows(texts, coder.special):
                    n[i] = len(coder.library.encode(texts[i].as_py(), add_special_tokens=False).ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pc.binary_length(texts).cast(pa.int64()), pa.array(n), pa.array(n > limit)],
                    [id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
