import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm import jobs


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.read(spark, folder, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_odd_tables(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0


@pytest.fixture
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def ids(docs):
    return sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def test_low_quality_goes(spark, folder):
    docs, labels = jobs.read(spark, folder, "documents"), jobs.read(spark, folder, "labels")
    kept = corpus_pipeline.keep_good(spark, docs, folder).join(labels, "doc_id").agg(
        F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).first()
    known = labels.join(docs, "doc_id").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).first()
    assert kept["good"] >= 0.95 * known["good"] and (kept["bad"] or 0) <= 0.1 * known["bad"]


def test_one_copy_stays(spark, folder, documents, prose):
    near = prose(1) + " end"
    docs = documents([(7, prose(1)), (3, near), (5, prose(1)), (8, prose(2)), (9, None), (10, "")])
    assert ids(corpus_pipeline.keep_distinct(spark, docs, folder)) == [3, 8, 9, 10]


def test_leaked_questions_go(spark, folder, documents, prose):
    item = max((r["text"] for r in jobs.read(spark, folder, "benchmark").collect()), key=len)
    docs = documents([(1, f"{prose(1)}. {item} {prose(2)}"), (2, prose(3)), (3, None)])
    assert ids(corpus_pipeline.drop_leaked(spark, docs, folder)) == [2, 3]


def test_secrets_are_masked(spark, folder, documents):
    # The password is made up for this test.
    docs = documents([(1, "password = correcthorse1 stays"), (2, "clean"), (3, None)])
    masked = {r["doc_id"]: r["text"] for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert masked == {1: "password = [credential] stays", 2: "clean", 3: None}


def test_packed_pieces_fill_their_sequences(spark, folder, documents, prose):
    packed = corpus_pipeline.pack_sequences(spark, documents([(1, prose(1, 3000)), (2, "short"), (3, None), (4, "")]), folder)
    rows = sorted((r["sequence_id"], r["offset"], r["length"], r["doc_id"]) for r in packed.collect())
    assert {r[3] for r in rows} == {1, 2, 3, 4}
    ends = {}
    for sequence, offset, length, _ in rows:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048
