"""Bounded training samples from tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_texts(rows: DataFrame, text_col: str, size: int, most_chars: int) -> DataFrame:
    """At most ``size`` different texts of up to ``most_chars`` characters, as columns key and text.

    All rows take part: hashes of the texts fall into ``size`` bins and the
    smallest of each bin is chosen. Only hashes are shuffled to choose, so no
    task or driver receives more than the chosen texts.
    """
    short = rows.where(F.length(text_col) <= most_chars).select(
        F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    chosen = short.groupBy(F.pmod("key", F.lit(size)).alias("bin")).agg(F.min("key").alias("key")).select("key")
    return short.join(F.broadcast(chosen), "key").groupBy("key").agg(F.first("text").alias("text"))
