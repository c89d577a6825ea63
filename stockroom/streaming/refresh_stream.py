"""Run the refresh job once per complete source extract, as extracts are announced.

An extract is announced by a marker file (JSON lines with ``run_id, run_date, now, source``) written
after all ten of its tables are complete. The marker folder is read as a file stream, one marker file
per micro-batch and in arrival order (several markers in one file: in line order), and each marker runs :func:`stockroom.plans.refresh.refresh_all`.
Run ids already committed are skipped, and the stream checkpoint records which markers were handled,
so a restarted stream resumes without reapplying extracts. Only markers flow through the stream; the
extracts themselves are read by the refresh job in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockroom.plans.refresh import refresh_all
from stockroom.sources.tables import Tables
from stockroom.streaming.ledger_stream import ANY_AGE

MARKER_SCHEMA = "run_id string, run_date date, now timestamp, source string"


def refresh_stream(spark: SparkSession, markers: str, target: str, checkpoint: str, overlap_days: int = 30,
                   open_source: Callable[[SparkSession, str], Tables] = Tables.from_dir) -> list[str]:
    """Apply every announced extract available now, in order; return the run ids applied or skipped."""
    seen: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        for m in batch.collect():
            result = refresh_all(spark, open_source(spark, m["source"]), target, m["run_date"], m["now"],
                                 run_id=m["run_id"], overlap_days=overlap_days)
            seen.append(("skipped " if result.skipped else "applied ") + m["run_id"])

    stream = spark.readStream.schema(MARKER_SCHEMA).option("maxFilesPerTrigger", "1").option("maxFileAge", ANY_AGE).json(markers)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return seen
