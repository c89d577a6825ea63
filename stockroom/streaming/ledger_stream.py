"""Streaming balances, in-transit stock and daily sales.

Facts are read as file streams with their declared schemas; rows are mapped exactly as in the batch
ledger. No watermark is set: late rows always update their own key or day, which is what stock
balances need. State grows with the number of keys (batches, documents, store-days), not with rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockroom.functions.columns import qty, status_passes
from stockroom.operators.ledger import ledger_arms
from stockroom.schemas import FACTS, QTY, SUM_QTY, TABLE_SCHEMAS
from stockroom.sources.tables import Tables
from stockroom.streaming.changelog import current, run_update_query

K = ("store_code", "barcode", "sal_barcode")
#: File streams skip files much older than the newest one seen; backfills and copies keep old timestamps.
ANY_AGE = "36500d"


def fact_streams(spark: SparkSession, paths: Mapping[str, str], max_files_per_trigger: int | None = None) -> Tables:
    """A bundle of streaming DataFrames, one per fact, from directories or glob patterns of Parquet files."""
    frames = {}
    for name in FACTS:
        if name not in paths:
            continue
        reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        frames[name] = reader.parquet(paths[name])
    return Tables(spark, frames=frames)


def ledger_stream(streams: Tables) -> DataFrame:
    """The seven facts as one stream of ledger rows (dated rows only)."""
    arms = ledger_arms(streams)
    out = arms[0]
    for arm in arms[1:]:
        out = out.unionByName(arm)
    return out.filter(F.col("txn_date").isNotNull())


BALANCE_SCHEMA = StructType([StructField(c, StringType()) for c in K] + [StructField("stock_qty", QTY)])


def ledger_balance_stream(spark: SparkSession, paths: Mapping[str, str], sink: str, checkpoint: str) -> DataFrame:
    """Maintain ``stock_qty`` per store and batch over every dated ledger row; return the current balances."""
    led = ledger_stream(fact_streams(spark, paths))
    agg = led.groupBy(*K).agg(qty(F.sum(F.col("in_qty") - F.col("out_qty"))).alias("stock_qty"))
    run_update_query(agg, sink, checkpoint)
    return current(spark, sink, K, ["stock_qty"], BALANCE_SCHEMA)


SALES_SCHEMA = "store_code string, txn_date date, net_sold decimal(28,4), lines bigint"


def daily_sales_stream(spark: SparkSession, sale_path: str, sink: str, checkpoint: str) -> DataFrame:
    """Maintain net units sold and line count per store and day; late rows update their own day."""
    sale = fact_streams(spark, {"sale": sale_path}).sale
    agg = sale.groupBy("store_code", "txn_date").agg(
        (F.sum("sale_qty") - F.sum("rtn_qty")).cast(SUM_QTY).alias("net_sold"),
        F.count(F.lit(1)).alias("lines"),
    )
    run_update_query(agg, sink, checkpoint)
    return current(spark, sink, ["store_code", "txn_date"], ["net_sold", "lines"], SALES_SCHEMA)


DOC_KEYS = ("challan_no", "barcode", "sal_barcode", "destination")
DOC_SCHEMA = "challan_no string, barcode string, sal_barcode string, destination string, sent_qty decimal(28,4), received_qty decimal(28,4)"


def pending_stock_stream(spark: SparkSession, dispatch_path: str, receipt_path: str, sink: str,
                         checkpoint: str) -> DataFrame:
    """Maintain sent and received quantities per document and batch; return pending stock per destination.

    The stream keeps document-level totals (dispatches per destination, receipts per document without
    destination), so a receipt may arrive before its dispatch. Pending stock is then derived from the
    current totals exactly as in the batch job: floored at zero per document and summed per batch.
    """
    streams = fact_streams(spark, {"store_delivery_details": dispatch_path, "store_delivery_receive": receipt_path})
    zero = F.lit(0).cast("decimal(18,4)")
    sent = streams.store_delivery_details.filter(
        F.col("txn_date").isNotNull() & status_passes(("REJECTED",))
    ).select("challan_no", "barcode", "sal_barcode", F.col("delivery_to").alias("destination"),
             F.col("del_qty").alias("sent"), zero.alias("got"))
    got = streams.store_delivery_receive.filter(F.col("txn_date").isNotNull()).select(
        "challan_no", "barcode", "sal_barcode", F.lit(None).cast("string").alias("destination"),
        zero.alias("sent"), F.col("rcv_qty").alias("got"))
    agg = sent.unionByName(got).groupBy(*DOC_KEYS).agg(
        F.sum("sent").cast(SUM_QTY).alias("sent_qty"), F.sum("got").cast(SUM_QTY).alias("received_qty")
    )
    run_update_query(agg, sink, checkpoint)
    docs = current(spark, sink, DOC_KEYS, ["sent_qty", "received_qty"], DOC_SCHEMA)
    doc_batch = ["challan_no", "barcode", "sal_barcode"]
    received = docs.filter(F.col("destination").isNull()).select(*doc_batch, "received_qty")
    dispatched = docs.filter(F.col("destination").isNotNull()).select(*doc_batch, "destination", "sent_qty")
    pend = F.greatest(F.col("sent_qty") - F.coalesce(F.col("received_qty"), F.lit(0)), F.lit(0))
    return (
        dispatched.join(received, doc_batch, "left")
        .groupBy(F.col("destination").alias("store_code"), "barcode", "sal_barcode")
        .agg(qty(F.sum(pend)).alias("pending_stock"))
    )
