"""Exception lists for stock control: negative balances, transfer shortfalls and unmatched receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import qty, status_passes
from stockroom.operators.balances import DOC_BATCH, K, received_groups, transfer_balances
from stockroom.operators.ledger import ledger_upto
from stockroom.sources.tables import Tables


def negative_stock_exceptions(t: Tables, as_of, stores=None) -> DataFrame:
    """Batches whose on-hand balance is below zero on ``as_of``, with the store name and last movement day.

    The store name comes from the store master by code (NULL for unknown stores; the smallest name if a
    code repeats).
    """
    bal = ledger_upto(t, as_of, stores).groupBy(*K).agg(
        qty(F.sum(F.col("in_qty") - F.col("out_qty"))).alias("onhand_qty"),
        F.max("txn_date").alias("last_movement_date"),
    ).filter(F.col("onhand_qty") < 0)
    names = t.store_master.groupBy("store_code").agg(F.min("store_name").alias("store_name"))
    return bal.join(names, "store_code", "left").select(
        "store_code", "store_name", "barcode", "sal_barcode", "onhand_qty", "last_movement_date"
    )


def transfer_shortfalls(t: Tables, as_of, stores=None) -> DataFrame:
    """Document lines whose dispatched quantity is not fully received by ``as_of``, with days outstanding."""
    tb = transfer_balances(t, as_of, stores).filter(F.col("sent_qty") > F.col("received_qty"))
    return tb.select(
        "challan_no", "delivery_to", "barcode", "sal_barcode",
        qty("sent_qty").alias("sent_qty"),
        qty("received_qty").alias("received_qty"),
        qty(F.col("sent_qty") - F.col("received_qty")).alias("pending_qty"),
        "first_dispatch_date",
        F.datediff(F.lit(as_of), F.col("first_dispatch_date")).cast("bigint").alias("days_outstanding"),
    )


def unmatched_receipts(t: Tables, as_of) -> DataFrame:
    """Receipt groups (document and batch) that match no counted dispatch, so they offset nothing."""
    counted = (
        t.store_delivery_details.filter((F.col("txn_date") <= F.lit(as_of)) & status_passes(("REJECTED",)))
        .select(*DOC_BATCH)
    )
    return (
        received_groups(t, as_of)
        .join(counted, list(DOC_BATCH), "left_anti")
        .select(*DOC_BATCH, qty("received_qty").alias("rcv_qty"), "receipt_rows")
    )


def transfer_lead_time(t: Tables) -> DataFrame:
    """Days from dispatch to first receipt, per sender, destination and month of dispatch.

    A dispatch line group is a counted (non-REJECTED) dispatch of one document and batch to one
    destination, dated by its first dispatch; it is received on the first receipt date of that document
    and batch at that destination (any status). Per sender, destination and
    dispatch month: ``lines`` groups, ``received`` groups with a receipt, and the average and largest
    ``lead_days`` over received groups (negative when a receipt is dated before its dispatch).
    Undated rows are ignored.
    """
    sent = (
        t.store_delivery_details.filter(F.col("txn_date").isNotNull() & status_passes(("REJECTED",)))
        .groupBy("challan_no", "delivery_from", "delivery_to", "barcode", "sal_barcode")
        .agg(F.min("txn_date").alias("sent_date"))
    )
    got = (
        t.store_delivery_receive.filter(F.col("txn_date").isNotNull())
        .groupBy(*DOC_BATCH, "delivery_to")
        .agg(F.min("txn_date").alias("received_date"))
    )
    lead = F.datediff("received_date", "sent_date")
    return (
        sent.join(got, [*DOC_BATCH, "delivery_to"], "left")
        .groupBy("delivery_from", "delivery_to", F.trunc("sent_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("received_date").alias("received"),
            F.avg(lead).alias("avg_lead_days"),
            F.max(lead).cast("bigint").alias("max_lead_days"),
        )
    )
