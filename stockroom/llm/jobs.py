"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its report.

The reports are compact (ids, scores, checksums); the operators behind them return texts, spans and tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stockroom.llm import (contamination, language, near_duplicates as duplicates, neighbours, packing, quality, secrets,
                           sharding, token_counts, toxicity)
from stockroom.sources.tables import table_path

SEQUENCE_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A fixed split of rows into folds, by a checksum of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out from learning, to measure accuracy on."""
    documents = read(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit(documents.filter(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is the one to keep."""
    return duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def quality_model(spark: SparkSession, tables_dir: str) -> quality.AttentionModel:
    """Learned from the labelled documents outside fold 1 of 3."""
    return quality.fit(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels").filter(fold("doc_id", 3) != 1))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 1 of 3 is held out from learning."""
    model = quality_model(spark, tables_dir)
    return read(spark, tables_dir, "documents").select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 1 of 3 is held out from learning. Only a clear case is predicted toxic."""
    documents = read(spark, tables_dir, "documents")
    lexicon = toxicity.fit(documents, read(spark, tables_dir, "labels").filter(fold("doc_id", 3) != 1))
    return documents.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), toxicity.score(F.col("text"), lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.search(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, all spans, and how many look live."""
    found = secrets.scan(read(spark, tables_dir, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != secrets.KINDS.index("token"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(secrets.describe(base), 256).alias("base_sha256"),
        secrets.describe(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document, by a vocabulary learned from a sample of them."""
    documents = read(spark, tables_dir, "documents")
    return documents.select(
        "doc_id", token_counts.count_tokens(F.col("text"), token_counts.learn_vocabulary(documents)).alias("n_tokens"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.tokenize(read(spark, tables_dir, "documents"), tokenizer_file(SEQUENCE_TOKENIZER))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of near-equal bytes."""
    return sharding.assign_shards(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with the question and how much of it they hold."""
    return contamination.leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
