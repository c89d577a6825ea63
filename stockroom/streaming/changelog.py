"""Exactly-once change logs for streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the keys whose totals changed. Each
micro-batch's changes are written to their own ``batch_id=<n>`` directory, overwriting it if the batch is
replayed after a failure, so a restarted query never counts a row twice. The current value of a key is
its row in the highest batch that touched it; the state itself lives in the checkpoint's state store.

:func:`snapshot` folds the log up to its latest batch into ``<sink>_snapshots/upto=<n>``; readers then
combine the newest snapshot with the batches after it, so reading the current state costs the same
however long the stream has run. Old batch folders are left in place for the operator to expire.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans import storage


def batch_writer(sink: str):
    """A ``foreachBatch`` function appending each micro-batch's changed rows to ``sink``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(storage.join(sink, f"batch_id={batch_id}"))

    return write


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider was chosen.

    The default provider holds all state in executor memory; state here has one entry per batch,
    document or store-day, which outgrows memory on a large estate. A restarted query keeps the
    provider recorded in its checkpoint.
    """
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def run_update_query(agg: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Run an update-mode aggregation over everything available now, recording changes in ``sink``."""
    use_rocksdb_state(agg.sparkSession)
    writer = agg.writeStream.outputMode("update").foreachBatch(batch_writer(sink))
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    out = []
    for path in storage.list_dirs(spark, folder):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(prefix + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _latest_values(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = [F.max_by(v, "batch_id").alias(v) for v in values]
    return log.groupBy(*keys).agg(*latest)


def current(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str], schema) -> DataFrame:
    """Latest value of every key recorded in ``sink`` (empty when nothing was written yet)."""
    batches = _ids(spark, sink, "batch_id")
    snaps = _ids(spark, sink + "_snapshots", "upto")
    if not batches and not snaps:
        return spark.createDataFrame([], schema)
    cols = [*keys, *values, "batch_id"]
    parts = []
    if snaps:
        upto = snaps[-1]
        snap = spark.read.parquet(storage.join(sink + "_snapshots", f"upto={upto}"))
        parts.append(snap.withColumn("batch_id", F.lit(upto)).select(*cols))
        batches = [b for b in batches if b > upto]
    if batches:
        log = spark.read.parquet(sink).filter(F.col("batch_id") >= F.lit(batches[0]))
        parts.append(log.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _latest_values(out, keys, values)


def snapshot(spark: SparkSession, sink: str, keys: Sequence[str], values: Sequence[str], schema) -> int | None:
    """Fold the change log up to its latest batch into a snapshot; return that batch id (None if empty).

    Writing the same snapshot twice is harmless: it is keyed by the batch id it covers.
    """
    batches = _ids(spark, sink, "batch_id")
    if not batches:
        return None
    upto = batches[-1]
    state = current(spark, sink, keys, values, schema)
    state.write.mode("overwrite").parquet(storage.join(sink + "_snapshots", f"upto={upto}"))
    return upto
