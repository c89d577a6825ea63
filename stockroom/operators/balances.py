"""Point-in-time balances per store and batch.

Every function takes the table bundle ``t``, an inclusive ``as_of`` date and an optional ``stores`` list
(``None`` = every store, ``[]`` = none). Only ledger rows dated on or before ``as_of`` count; NULL-dated
adjustments are in the ledger but in no balance. Balances are sums, so Spark combines rows map-side
before the shuffle and a hot batch never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import apply_filters, coalesce_zero, in_list, qty, status_passes
from stockroom.operators.ledger import ledger_upto, stock_ledger
from stockroom.sources.tables import Tables

K = ("store_code", "barcode", "sal_barcode")
DOC_BATCH = ("challan_no", "barcode", "sal_barcode")


def _net():
    return F.col("in_qty") - F.col("out_qty")


def stock_qty(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, stock_qty``: all ledger in minus all ledger out up to ``as_of``; zero and negative stay."""
    return ledger_upto(t, as_of, stores).groupBy(*K).agg(qty(F.sum(_net())).alias("stock_qty"))


def opening_onhand(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, opening_qty, onhand_qty``: balance at the end of the previous day and of ``as_of``.

    Both come from one pass: the opening balance is a filtered sum of the same rows.
    """
    net = _net()
    return ledger_upto(t, as_of, stores).groupBy(*K).agg(
        qty(coalesce_zero(F.sum(F.when(F.col("txn_date") < F.lit(as_of), net)))).alias("opening_qty"),
        qty(F.sum(net)).alias("onhand_qty"),
    )


def lifetime_sales(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, lt_sale_qty``: units sold minus units returned by customers up to ``as_of``."""
    sale = apply_filters(t.sale.filter(F.col("txn_date") <= F.lit(as_of)), in_list("store_code", stores))
    return sale.groupBy(*K).agg(qty(F.sum(F.col("sale_qty") - F.col("rtn_qty"))).alias("lt_sale_qty"))


def movement_history(t: Tables, as_of, stores=None) -> DataFrame:
    """``store_code, barcode``: items with at least one non-zero ledger row up to ``as_of``.

    The test is per ledger row, before netting: movements that cancel out still count.
    """
    moved = (F.col("in_qty") != 0) | (F.col("out_qty") != 0)
    return ledger_upto(t, as_of, stores).filter(moved).select("store_code", "barcode").distinct()


def sent_groups(t: Tables, as_of, stores=None) -> DataFrame:
    """Dispatched quantity per document, destination and batch (REJECTED dispatches excluded)."""
    sent = apply_filters(
        t.store_delivery_details.filter((F.col("txn_date") <= F.lit(as_of)) & status_passes(("REJECTED",))),
        in_list("delivery_to", stores),
    )
    return sent.groupBy("challan_no", "delivery_to", "barcode", "sal_barcode").agg(
        F.sum("del_qty").alias("sent_qty"),
        F.min("txn_date").alias("first_dispatch_date"),
    )


def received_groups(t: Tables, as_of, stores=None) -> DataFrame:
    """Received quantity per document and batch, whatever the status; the destination is ignored."""
    rcv = apply_filters(t.store_delivery_receive.filter(F.col("txn_date") <= F.lit(as_of)),
                        in_list("delivery_to", stores))
    return rcv.groupBy(*DOC_BATCH).agg(F.sum("rcv_qty").alias("received_qty"), F.count("*").alias("receipt_rows"))


def transfer_balances(t: Tables, as_of, stores=None) -> DataFrame:
    """Per document, destination and batch: sent, received (0 if none) and what still pends.

    Receipts are matched on document and batch only, so two destinations on one document are both
    offset by all its receipts. A shortfall is floored at zero per document and never expires.
    """
    got = received_groups(t, as_of, stores).select(*DOC_BATCH, "received_qty")
    return (
        sent_groups(t, as_of, stores)
        .join(got, list(DOC_BATCH), "left")
        .withColumn("received_qty", F.coalesce(F.col("received_qty"), F.lit(0).cast("decimal(28,4)")))
        .withColumn("pending_qty", F.greatest(F.col("sent_qty") - F.col("received_qty"), F.lit(0)))
    )


def pending_stock(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, pending_stock``: in-transit stock credited to the destination; zero rows stay.

    ``stores`` filters both dispatches and receipts by destination before matching.
    """
    return (
        transfer_balances(t, as_of, stores)
        .groupBy(F.col("delivery_to").alias("store_code"), "barcode", "sal_barcode")
        .agg(qty(F.sum("pending_qty")).alias("pending_stock"))
    )


def stock_position(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, opening_qty, on_hand_qty, pending_qty``: balances and in-transit stock aligned; a missing side is 0."""
    oo = opening_onhand(t, as_of, stores)
    pend = pending_stock(t, as_of, stores)
    return oo.join(pend, list(K), "full").select(
        *K,
        qty(coalesce_zero("opening_qty")).alias("opening_qty"),
        qty(coalesce_zero("onhand_qty")).alias("on_hand_qty"),
        qty(coalesce_zero("pending_stock")).alias("pending_qty"),
    )


def _last_closing(balances: DataFrame, before) -> DataFrame:
    """Each key's last running totals of a month that ended before a date."""
    return balances.filter(F.col("month_end") < F.lit(before)).groupBy(*K).agg(
        F.max("month_end").alias("month_end"), *[F.max_by(c, "month_end").alias(c) for c in ("closing_qty", "sold_qty", "moved")])


def month_end_balances(t: Tables, previous: DataFrame | None = None, since=None) -> DataFrame:
    """Totals of each batch at the end of each month in which it moved.

    ``K, month_end, closing_qty`` (balance), ``last_day_qty`` (net movement of the month's last day), ``sold_qty``
    (units sold less returned so far) and ``moved`` (whether anything but zero was ever moved).

    With ``previous`` balances and ``since``, the first day of a month, only movements from that day on are
    read and only their months returned. A window holds one row per month of a batch.
    """
    moved = stock_ledger(t).filter(F.col("txn_date").isNotNull() if since is None else F.col("txn_date") >= F.lit(since))
    months = moved.groupBy(*K, F.last_day("txn_date").alias("month_end")).agg(
        qty(F.sum(_net())).alias("closing_qty"),
        qty(coalesce_zero(F.sum(F.when(F.col("txn_date") == F.last_day("txn_date"), _net())))).alias("last_day_qty"),
        qty(coalesce_zero(F.sum(F.when(F.col("source_type") == "SALE", -_net())))).alias("sold_qty"),
        F.bool_or((F.col("in_qty") != 0) | (F.col("out_qty") != 0)).alias("moved"))
    if previous is not None:
        months = months.unionByName(_last_closing(previous, since), allowMissingColumns=True)
    upto = Window.partitionBy(*K).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = months.withColumns({"closing_qty": qty(F.sum("closing_qty").over(upto)), "sold_qty": qty(F.sum("sold_qty").over(upto)),
                              "moved": F.max("moved").over(upto)})
    return out if since is None else out.filter(F.col("month_end") >= F.lit(since))


def balance_from_months(t: Tables, as_of) -> DataFrame:
    """:func:`stock_qty` from stored month-end balances plus the movements of ``as_of``'s month."""
    month = F.trunc(F.lit(as_of).cast("date"), "month")
    moved = ledger_upto(t, as_of).filter(F.col("txn_date") >= month).select(*K, _net().alias("closing_qty"))
    rows = moved.unionByName(_last_closing(t.month_end_balances, month).select(*K, "closing_qty"))
    return rows.groupBy(*K).agg(qty(F.sum("closing_qty")).alias("stock_qty"))
