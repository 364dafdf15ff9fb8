"""The corpus pipeline over a small table with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import simhash


def test_stages(spark, data_root, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    source = os.path.join(data_root, "sf0.001")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    item = benchmark.first().text
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(60)
    whole = docs.where("length(text) > 300").first()
    odd = [(9001, None), (9002, ""), (9003, "12 34"), (9004, whole.text), (9005, f"Some words of another text {item} and more of them"),
           (None, "a text without any key in it")]
    extra = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in odd], docs.schema)
    seen, docs = [], docs.union(extra)
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        folder = str(tmp_path / str(number))
        stage(spark, docs, source).write.parquet(folder)
        docs = spark.read.parquet(folder)
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == (columns if number < 4 else ["doc_id", "n_tokens", "ids", "restored"]), name
    assert not seen[0] & {9001, 9002, 9003} and {9004, 9005, None} <= seen[0]
    assert 9004 not in seen[1] and 9005 in seen[2] and 9005 not in seen[3] and None in seen[4]
    assert all(r.restored for r in docs.collect())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, extra.limit(0), source).count() == 0


def test_unlabelled_documents_stay(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "字", None), (None, "é", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, None]


def test_groups_keep_one_document(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(3, text), (3, text), (2, text + " end"), (8, "other"), (None, text)], "doc_id long, text string")
    assert simhash.MAX_BITS == 3
    assert sorted((r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()), key=str) == [2, 8, None]


def test_documents_without_id_stay_spread(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(40)] + [(1, "other")], "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.count() == 41
    assert kept.where("doc_id IS NULL").select(F.spark_partition_id()).distinct().count() == 4
