"""Intermediate tables in the cluster's shared folder, and samples of bounded size."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stockroom.plans import storage


class Workspace:
    """Tables one job writes under ``spark.checkpoint.dir`` and reads again.

    Writing cuts the lineage: a lost executor costs the tasks of the current step, never the steps
    before it. Without the setting, a local session gets a temporary folder; a cluster must name one,
    since its executors share no disk.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        root = storage.scratch_root(spark)
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="run-")
            spark.sparkContext.setCheckpointDir(root)
        self._spark = spark
        self._own = storage.ScratchDirs()
        self._home = self._own.new(root, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet and read back."""
        path = self._own.claim(storage.join(self._home, name))
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table this workspace wrote, once nothing reads it any more."""
        storage.remove_own(self._spark, storage.join(self._home, name), self._own)


#: Rows of a sample over all its labels.
SAMPLE_ROWS = 64_000


def bounded_sample(df: DataFrame, label: str, key: Column, per_label: int, total: int = SAMPLE_ROWS) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``key``.

    Classifiers are fitted on such a sample on Spark's driver. Every value is in it; with so many that the
    sample would exceed ``total`` rows, the frequent ones get equal parts of what the rare ones leave. The
    same rows are chosen on every run, and no rows are shuffled.
    """
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).count().orderBy("count", label).collect()
    if not counts:
        return df.filter(F.lit(False))
    left, shares = total, []
    for i, (value, n) in enumerate(counts):
        rows = min(n, per_label, max(left // (len(counts) - i), 1))
        left -= rows
        shares.append((value, rows / n))
    schema = StructType([StructField("_label", df.schema[label].dataType), StructField("_share", DoubleType())])
    shares = F.broadcast(df.sparkSession.createDataFrame(shares, schema))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return df.join(shares, (F.col(label) == F.col("_label")) & (place < F.col("_share"))).select(*df.columns)


def labelled_texts(documents: DataFrame, labels: DataFrame, per_label: int, label: str, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key, label, text`` of about ``per_label`` documents of each label (0 and 1; others are left out).

    The sample is drawn from ``labels`` alone and its ids are sent to the documents, so no text is shuffled.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    sample = F.broadcast(bounded_sample(known, "label", F.col("key").cast("string"), per_label))
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key").select("key", "label", "text")
