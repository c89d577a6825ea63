"""The stock ledger: the seven movement facts normalised into one table of batch movements.

Each fact contributes one arm; every kept fact row becomes one ledger row (repeats are real movements
and stay). The arms are folded with ``unionByName``, so filters and column pruning applied to the ledger
reach each fact's Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import status_passes
from stockroom.schemas import DEC
from stockroom.sources.tables import Tables

LEDGER_COLUMNS = ("store_code", "barcode", "sal_barcode", "txn_date", "in_qty", "out_qty", "source_type")

# Movement types, the fact each comes from, and the statuses it drops.
ARMS = (
    ("PURCHASE", "purchase_rcv_details", ("REJECTED", "PENDING")),
    ("DELIVERY_RECEIVE", "store_delivery_receive", ()),
    ("SALE", "sale", ()),
    ("ADJUSTMENT", "inv_tracking_summary", ()),
    ("DELIVERY_DISPATCH", "store_delivery_details", ("REJECTED",)),
    ("DAMAGE", "store_dml", ("REJECTED",)),
    ("PURCHASE_RETURN", "purchase_return_details", ("REJECTED",)),
)
SOURCE_TYPES = tuple(a[0] for a in ARMS)


def _zero() -> Column:
    return F.lit(0).cast(DEC)


def _arm(df: DataFrame, source_type: str, store: str, in_qty: Column, out_qty: Column,
         keep: Column | None = None) -> DataFrame:
    if keep is not None:
        df = df.filter(keep)
    return df.select(
        F.col(store).alias("store_code"),
        "barcode",
        "sal_barcode",
        "txn_date",
        in_qty.cast(DEC).alias("in_qty"),
        out_qty.cast(DEC).alias("out_qty"),
        F.lit(source_type).alias("source_type"),
    )


def ledger_arms(t: Tables, date_filter: Column | None = None) -> list[DataFrame]:
    """The seven ledger arms; ``date_filter`` (on ``txn_date``) is applied inside each arm."""
    adj = F.col("adj_qty")
    ZERO = _zero()
    arms = [
        _arm(t.purchase_rcv_details, "PURCHASE", "store_code", F.col("pur_qty"), ZERO,
             status_passes(("REJECTED", "PENDING"))),
        _arm(t.store_delivery_receive, "DELIVERY_RECEIVE", "delivery_to", F.col("rcv_qty"), ZERO),
        _arm(t.sale, "SALE", "store_code", F.col("rtn_qty"), F.col("sale_qty")),
        _arm(t.inv_tracking_summary, "ADJUSTMENT", "store_code",
             F.when(adj > 0, adj).otherwise(ZERO), F.when(adj < 0, -adj).otherwise(ZERO)),
        _arm(t.store_delivery_details, "DELIVERY_DISPATCH", "delivery_from", ZERO, F.col("del_qty"),
             status_passes(("REJECTED",))),
        _arm(t.store_dml, "DAMAGE", "store_code", ZERO, F.col("dml_qty"), status_passes(("REJECTED",))),
        _arm(t.purchase_return_details, "PURCHASE_RETURN", "store_code", ZERO, F.col("rtn_qty"),
             status_passes(("REJECTED",))),
    ]
    if date_filter is not None:
        arms = [a.filter(date_filter) for a in arms]
    return arms


def stock_ledger(t: Tables) -> DataFrame:
    """All movements: ``store_code, barcode, sal_barcode, txn_date, in_qty, out_qty, source_type``.

    Status is tested after upper-casing and trimming spaces and a NULL status passes. Purchases drop
    REJECTED and PENDING, receipts count whatever their status, dispatches, damage and supplier returns
    drop REJECTED. Sales and adjustments have no status. Dispatches leave the sender, receipts arrive at
    the destination. NULL-dated adjustments stay in the ledger (balances exclude them by date).
    """
    arms = ledger_arms(t)
    out = arms[0]
    for arm in arms[1:]:
        out = out.unionByName(arm)
    return out


def ledger_upto(t: Tables, as_of, stores=None) -> DataFrame:
    """Ledger rows dated on or before ``as_of`` (NULL dates excluded), optionally for some stores."""
    from stockroom.functions.columns import in_list

    cond = F.col("txn_date") <= F.lit(as_of)
    store_cond = in_list("store_code", stores)
    if store_cond is not None:
        cond = cond & store_cond
    arms = ledger_arms(t)
    out = arms[0].filter(cond)
    for arm in arms[1:]:
        out = out.unionByName(arm.filter(cond))
    return out
