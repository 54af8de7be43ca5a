"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, folder) and returns a lazy DataFrame over all rows
of its table. Tokenizer files are looked up in the folder that TOKENIZER_DIR
names.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.llm import (
    archives,
    contamination,
    main_text,
    packing,
    private_data,
    quality,
    resampling,
    sharding,
    similarity,
    token_counts,
    token_files,
    vector_codes,
)
from propspark.llm.tokens import tokenizer_path
from propspark.sources.storage import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files and summarise what is read back."""
    documents = _table(spark, folder, "documents")
    files = token_files.write_token_files(
        documents, tokenizer_path("word_bpe_49k.json"), new_run_dir(spark, "token-files"), end_id=1)
    return token_files.read_token_files(spark, files)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of ten benchmark words, and the items they come from."""
    run = new_run_dir(spark, "contamination")
    index = contamination.build_index(_table(spark, folder, "documents"), f"{run}/index")
    items = contamination.store_items(_table(spark, folder, "benchmark"), f"{run}/items")
    return contamination.find_passages(index, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and describe the records read back from them."""
    index = archives.write_archives(_table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    return archives.read_records(index).select(
        F.col("record").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "url",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies and number of similar documents of every document."""
    return similarity.similar_documents(_table(spark, folder, "documents")).drop("group", "row")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it stays in the corpus."""
    return quality.judged(_table(spark, folder, "documents"), _table(spark, folder, "labels")).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = private_data.find_private_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("document.doc_id").alias("doc_id"), *map(count, private_data.BASE_KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal row counts and give each its place."""
    moved = sharding.shuffled_into_shards(_table(spark, folder, "documents"), shards=8)
    text = F.coalesce("row.text", F.lit(""))
    return moved.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every embedding with its error, the error of its label and a digest of the codebooks."""
    codes = vector_codes.compressed(_table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document towards the benchmark texts, and the rank of the quarter drawn by it."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
