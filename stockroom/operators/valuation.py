"""The shared report core: positions per batch, valued at current master prices.

All report inputs come from one daily aggregate of the ledger: per batch and day the net movement, the
net units sold and whether anything moved. In-transit stock per batch is appended as dateless rows, and
the result is hash-partitioned once by item (``store_code, barcode``). Balances, lifetime sales, movement
history, stock cycles, batch ages and item ages are then all computed inside that partitioning: every
later window and grouping on a batch or item key needs no further shuffle. The raw facts are shuffled
only after map-side combining, so a batch holding a large share of the sales costs no skewed task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import apply_filters, coalesce_zero, in_list, qty, value
from stockroom.operators.ageing import add_item_days, age_of, cycles_of, island_age_of, islands_of, mark_cycles, running_balance_of
from stockroom.operators.balances import pending_stock
from stockroom.operators.ledger import ledger_upto
from stockroom.operators.quality import require_unique
from stockroom.schemas import QTY, REPORT_MEASURES
from stockroom.sources.extract import collapse_prices
from stockroom.sources.tables import Tables

K = ("store_code", "barcode", "sal_barcode")
ITEM = ("store_code", "barcode")
SUM_TYPE = "decimal(29,4)"


@dataclass
class PositionCore:
    """Lazily evaluated frames over one item-partitioned daily aggregate."""

    as_of: object
    frame: DataFrame

    @property
    def daily(self) -> DataFrame:
        """``K, txn_date, net_qty``: one row per batch and day with ledger rows."""
        return self.frame.filter(F.col("txn_date").isNotNull()).select(*K, "txn_date", "net_qty")

    @cached_property
    def summary(self) -> DataFrame:
        """One row per batch with every report input, computed in a single chain of windows.

        Columns: ``K, opening_qty, on_hand_qty, pending_qty, lt_sale_qty, moved, item_moved,
        first_stock_date, last_stock_date, stock_age_days, item_stock_age_days, last_sale_date`` (the
        last day with net units sold).

        All windows partition by the batch or by its item, which the frame is already hash-partitioned
        on, so there is no shuffle after the frame and no branch that would read the ledger twice:

        * per batch, in date order: the running balance, the start of the latest cycle and every total so
          far, so that a batch's last row holds its totals; each cycle is emitted on the row that closes it;
        * only last rows and rows with a cycle go on, so the days of a task are sorted (and held) once;
        * the item's days in stock as the union length of its batches' cycles: with cycles sorted by
          start, each adds the days after the latest end seen before it.
        """
        as_of, date = F.lit(self.as_of), F.col("txn_date")
        running = Window.partitionBy(*K).orderBy(date.asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        start, end = F.col("cycle_start"), F.col("cycle_end")
        totals = {
            "opening_qty": F.sum(F.when(date < as_of, F.col("net_qty"))),
            "pending_qty": F.sum("pending_qty"),
            "lt_sale_qty": F.sum("sold_qty"),
            "moved": F.max("moved"),
            "first_stock_date": F.min(start),
            "last_stock_date": F.max(end),
            "stock_age_days": F.sum(F.datediff(end, start) + 1),
            "last_sale_date": F.max(F.when(F.col("sold_qty") > 0, date)),
        }
        rows = mark_cycles(self.frame, self.as_of).select(
            *K, "balance", "last", start, end, *[total.over(running).alias(name) for name, total in totals.items()])
        return (
            add_item_days(rows.filter(F.col("last") | start.isNotNull()))
            .withColumn("item_moved", F.max("moved").over(Window.partitionBy(*ITEM)))
            .filter("last")
            .select(
                *K,
                qty(coalesce_zero("opening_qty")).alias("opening_qty"),
                qty(coalesce_zero("balance")).alias("on_hand_qty"),
                qty(coalesce_zero("pending_qty")).alias("pending_qty"),
                qty(coalesce_zero("lt_sale_qty")).alias("lt_sale_qty"),
                F.coalesce("moved", F.lit(False)).alias("moved"),
                F.coalesce("item_moved", F.lit(False)).alias("item_moved"),
                "first_stock_date",
                "last_stock_date",
                F.col("stock_age_days").cast("bigint").alias("stock_age_days"),
                F.col("item_days").cast("bigint").alias("item_stock_age_days"),
                "last_sale_date",
            )
        )

    @property
    def positions(self) -> DataFrame:
        """``K, opening_qty, on_hand_qty, pending_qty, lt_sale_qty, moved, item_moved``."""
        return self.summary.select(*K, "opening_qty", "on_hand_qty", "pending_qty", "lt_sale_qty", "moved",
                                   "item_moved")

    @property
    def cycles(self) -> DataFrame:
        return cycles_of(running_balance_of(self.daily), self.as_of)

    @property
    def batch_age(self) -> DataFrame:
        """``K, first_stock_date, last_stock_date, stock_age_days``."""
        return age_of(self.cycles)

    @property
    def item_age(self) -> DataFrame:
        """``store_code, barcode, stock_age_days``."""
        return island_age_of(islands_of(self.cycles))


def position_core(t: Tables, as_of, stores=None) -> PositionCore:
    """Build the item-partitioned frame behind every report for ``as_of`` and ``stores``."""
    inq, outq = F.col("in_qty"), F.col("out_qty")
    daily = (
        ledger_upto(t, as_of, stores)
        .groupBy(*K, "txn_date")
        .agg(
            F.sum(inq - outq).cast(SUM_TYPE).alias("net_qty"),
            F.sum(F.when(F.col("source_type") == "SALE", outq - inq)).cast(SUM_TYPE).alias("sold_qty"),
            F.bool_or((inq != 0) | (outq != 0)).alias("moved"),
        )
        .withColumn("pending_qty", F.lit(None).cast(QTY))
    )
    pend = pending_stock(t, as_of, stores).select(
        *K,
        F.lit(None).cast("date").alias("txn_date"),
        F.lit(None).cast(SUM_TYPE).alias("net_qty"),
        F.lit(None).cast(SUM_TYPE).alias("sold_qty"),
        F.lit(None).cast("boolean").alias("moved"),
        F.col("pending_stock").alias("pending_qty"),
    )
    frame = daily.unionByName(pend).repartition(*ITEM)
    return PositionCore(as_of, frame)


@dataclass
class PositionTotals:
    """Like :class:`PositionCore`'s ``summary``, totalled straight per batch; ages and sale dates are NULL."""

    summary: DataFrame


def position_totals(t: Tables, as_of, stores=None) -> PositionTotals:
    """Report inputs for reports without ages: the ledger is netted per batch before its only shuffle."""
    inq, outq = F.col("in_qty"), F.col("out_qty")
    moved = ledger_upto(t, as_of, stores).groupBy(*K).agg(
        F.sum(F.when(F.col("txn_date") < F.lit(as_of), inq - outq)).cast(SUM_TYPE).alias("opening"),
        F.sum(inq - outq).cast(SUM_TYPE).alias("on_hand"),
        F.sum(F.when(F.col("source_type") == "SALE", outq - inq)).cast(SUM_TYPE).alias("sold"),
        F.bool_or((inq != 0) | (outq != 0)).alias("moved"),
    )
    pend = pending_stock(t, as_of, stores).withColumnRenamed("pending_stock", "pending")
    totals = moved.unionByName(pend, allowMissingColumns=True).repartition(*ITEM).groupBy(*K).agg(
        *[qty(coalesce_zero(F.sum(c))).alias(name) for c, name in (
            ("opening", "opening_qty"), ("on_hand", "on_hand_qty"), ("pending", "pending_qty"), ("sold", "lt_sale_qty"))],
        F.coalesce(F.max("moved"), F.lit(False)).alias("moved"),
    )
    return PositionTotals(totals.select(
        "*", F.max("moved").over(Window.partitionBy(*ITEM)).alias("item_moved"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("stock_age_days", "item_stock_age_days")],
        *[F.lit(None).cast("date").alias(c) for c in ("first_stock_date", "last_sale_date")]))


def require_unique_masters(t: Tables) -> None:
    """Reports join the store and item masters by code; a repeated code must fail the job."""
    require_unique([("store_master", t.store_master, "store_code"), ("product_file", t.product_file, "barcode")])


def _valued_columns() -> list:
    cols = []
    for name, qcol in (("opening", "opening_stock_qty"), ("on_hand", "on_hand_stock_qty"),
                       ("pending", "pending_stock_qty"), ("gross", "gross_stock_qty")):
        cols.append(value(qcol, "cpu").alias(f"{name}_cost_value"))
    for name, qcol in (("opening", "opening_stock_qty"), ("on_hand", "on_hand_stock_qty"),
                       ("pending", "pending_stock_qty"), ("gross", "gross_stock_qty")):
        cols.append(value(qcol, "mrp").alias(f"{name}_sal_value"))
    return cols


VALUED_COLUMNS = (
    "store_code", "store_name", "barcode", "sal_barcode", "user_barcode", "category", "sub_category",
    "item_name", "cpu", "mrp",
) + REPORT_MEASURES


def valued_rows(t: Tables, core: PositionCore | PositionTotals, categories=None, sub_categories=None,
                store_scope: DataFrame | None = None, product_scope: DataFrame | None = None,
                check_masters: bool = True) -> DataFrame:
    """Positions joined to store and item masters and priced.

    Besides the valued columns the rows carry ``item_moved`` (for listing), the batch's
    ``stock_age_days``, the item's ``item_stock_age_days`` and the batch's ``last_sale_date``.

    Unknown stores and items drop out (inner joins). Prices come from the collapsed price feed matched
    on ``sal_barcode`` alone; prices on the facts are ignored. ``store_scope`` and ``product_scope``
    restrict the stores and items a user may see. Rows that count on several dates keep their ``report_dates``.
    """
    dated = ["report_dates"] if "report_dates" in core.summary.columns else []
    if check_masters:
        require_unique_masters(t)
    stores = store_scope if store_scope is not None else t.store_master
    items = product_scope if product_scope is not None else t.product_file
    items = apply_filters(items, in_list("category", categories), in_list("sub_category", sub_categories))
    prices = collapse_prices(t.product_stock).select("sal_barcode", "cpu", "mrp")
    rows = (
        core.summary.join(stores.select("store_code", "store_name"), "store_code")
        .join(items.select("barcode", "user_barcode", "category", "sub_category", "item_name"), "barcode")
        .join(prices, "sal_barcode", "left")
    )
    gross = qty(F.col("on_hand_qty") + F.col("pending_qty"))
    rows = rows.select(
        *dated, "store_code", "store_name", "barcode", "sal_barcode", "user_barcode", "category", "sub_category",
        "item_name", "cpu", "mrp",
        F.col("opening_qty").alias("opening_stock_qty"),
        F.col("on_hand_qty").alias("on_hand_stock_qty"),
        F.col("pending_qty").alias("pending_stock_qty"),
        gross.alias("gross_stock_qty"),
        "lt_sale_qty",
        "item_moved",
        "stock_age_days",
        "item_stock_age_days",
        "first_stock_date",
        "last_sale_date",
    )
    return rows.select(*dated, *VALUED_COLUMNS[:15], *_valued_columns(), "item_moved", "stock_age_days",
                       "item_stock_age_days", "first_stock_date", "last_sale_date")


def listed(rows: DataFrame, always_list=()) -> DataFrame:
    """Keep rows of items that moved in the store, and every row of an always-listed store."""
    keep = F.col("item_moved")
    if always_list:
        keep = keep | F.col("store_code").isin(list(always_list))
    return rows.filter(keep)


def valued_position(t: Tables, as_of, stores=None, categories=None, sub_categories=None) -> DataFrame:
    """Per store and batch: quantities, lifetime sales and cost and retail values, with names."""
    core = position_totals(t, as_of, stores)
    return valued_rows(t, core, categories, sub_categories).select(*VALUED_COLUMNS)


def listed_position(t: Tables, as_of, stores=None, categories=None, sub_categories=None,
                    always_list=()) -> DataFrame:
    """Keys of the valued positions a report lists (moved items, or any item of an always-listed store)."""
    core = position_totals(t, as_of, stores)
    return listed(valued_rows(t, core, categories, sub_categories), always_list).select(*K)
