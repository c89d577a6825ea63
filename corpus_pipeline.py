"""Clean a corpus and pack it into training sequences.

``STAGES`` run in order: drop documents of low quality, keep one of each group of near-duplicates, drop
documents that hold benchmark questions, mask credentials, then tokenise and pack. Each stage's result is
written as Parquet to the shared checkpoint folder and read by the next, so a failure repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stockroom.llm import contamination, jobs, near_duplicates, packing, quality, secrets
from stockroom.llm.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(spark, sf_dir)
    return docs.filter(quality.score(F.col("text"), model) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates; rows without an id stay."""
    copies = near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    leaked = contamination.leaks(docs, jobs.read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by placeholders."""
    return secrets.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces and their place in the training sequences."""
    return packing.pack(packing.tokenize(docs, jobs.tokenizer_file(jobs.SEQUENCE_TOKENIZER)))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("contamination", drop_leaked),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    work, docs = Workspace(spark, "corpus"), jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir), name)
    return docs
