"""The whole way from documents to packed sequences, over odd rows."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidemark.llm import common, jobs


@pytest.fixture()
def odd_folder(spark, scratch):
    """Documents with nulls, repeated rows and ids, empty and very long texts, and columns that clash with the stages' own."""
    folder = os.path.join(data_root(), "sf0.001")
    docs = common.read(spark, folder, "documents")
    some = docs.filter("length(text) > 400").orderBy("doc_id").limit(3)
    changed = [
        some, some.withColumn("doc_id", F.lit(None).cast("long")), some.withColumn("text", F.lit(None).cast("string")),
        some.withColumn("text", F.lit("")), some.withColumn("lang", F.lit(None).cast("string")).withColumn("doc_id", F.col("doc_id") + 100_000),
        some.limit(1).withColumn("text", F.repeat(F.concat("text", F.lit("\n")), 200)).withColumn("doc_id", F.lit(200_000).cast("long")),
    ]
    for rows in changed:
        docs = docs.unionByName(rows)
    clash = {c: F.lit(1) for c in ("key", "component", "features", "score", "start", "length", "entity", "digest", "p", "doc")}
    docs.withColumns(clash).write.parquet(os.path.join(scratch, "documents.parquet"))
    common.read(spark, folder, "labels").write.parquet(os.path.join(scratch, "labels.parquet"))
    return scratch


def test_stages_keep_whole_clean_documents(spark, odd_folder):
    docs = common.read(spark, odd_folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = common.stored(stage(spark, docs, odd_folder), f"test-{name}")
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count(), name
        assert kept.exceptAll(docs).count() == 0, "rows stay as they are"
        docs = kept
    # of repeated rows, and of copies with and without an id, one is left
    assert docs.groupBy("text").count().filter("count > 1").count() == 0
    assert docs.filter("text is null or text = ''").count() == 0


def test_whole_pipeline(spark, odd_folder):
    pieces = corpus_pipeline.run(spark, odd_folder)
    tokens = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert tokens.count() > 50 and tokens.filter("n != all").count() == 0
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0


def test_no_documents(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    common.read(spark, folder, "documents").limit(0).write.parquet(os.path.join(scratch, "documents.parquet"))
    common.read(spark, folder, "labels").write.parquet(os.path.join(scratch, "labels.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
    for job in (jobs.scan_secrets, jobs.bpe_round_trip, jobs.score_quality, jobs.count_document_tokens, jobs.filter_by_rules):
        assert job(spark, scratch).count() == 0
