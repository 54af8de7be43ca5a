"""The corpus pipeline over whole tables and over odd rows."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_stages_chain(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = documents
    for _, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == documents.columns
        assert 0 < after.count() <= docs.count()
        docs = after
    packed = pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_one_document_of_each_group_stays(spark, documents, prose):
    a, b, c = prose(3, (40, 50), seed=41)
    docs = documents([(1, a), (2, a), (2, a), (3, b), (3, b), (3, c), (4, f"{c} end"), (5, ""), (None, None), (None, b)])
    kept = pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(1, a), (3, b), (3, c), (5, ""), (None, None)], key=str)


def test_contaminated_rows_go_and_others_of_their_id_stay(spark, documents, prose, tmp_path):
    item, clean = prose(2, (30, 30), vocabulary=500, seed=42)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(1, item), (1, clean), (None, item), (None, None)])
    kept = pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, clean), (None, None)], key=str)
