"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes the documents that the one before kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.llm import contamination, packing, private_data, quality, similarity
from propspark.llm.tokens import tokenizer_path
from propspark.sources.storage import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.judged(docs, labels).where("kept").select("document.*")


def _stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Write a list of row hashes, so that Spark knows its size before it meets the texts."""
    path = new_run_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Null and empty texts stay; rows that repeat id and text stay once.
    """
    found = similarity.similar_documents(docs).groupBy("group", "doc_id", "row").agg(F.count("*").alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = found.groupBy("group").agg(first.alias("first")).select("group", F.col("first.row").alias("kept"))
    # Only rows that go, and kept ones that repeat id and text (and so share their hash), are listed.
    marked = found.join(kept, "group").select(
        F.col("row").alias("__row"), F.when(F.col("row") == F.col("kept"), F.col("times")).otherwise(0).alias("__times"))
    listed = _stored(spark, marked.where("__times != 1"), "near-copies")
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(listed, "__row", "left")
    once = rows.where("__times IS NULL").select(docs.columns)
    return once.unionByName(rows.where("__times > 1").dropDuplicates(["__row"]).select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of ten words of a benchmark item; texts without words stay."""
    run = new_run_dir(spark, "contamination")
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))  # ids may repeat or be missing
    index = contamination.build_index(rows, f"{run}/index", id_col="__row")
    items = contamination.store_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"), f"{run}/items")
    hit = contamination.find_passages(index, items, id_col="__row").where("n_hit > 0").select("__row").distinct()
    return rows.join(_stored(spark, hit, "passages"), "__row", "left_anti").select(docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the length column up to date."""
    clean = private_data.redacted(private_data.find_private_data(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all token pieces in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", keep_one_of_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
