"""Summaries over time: month-end positions, monthly movement totals and approximate distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import month_start, qty, status_passes, value
from stockroom.operators.ageing import batch_stock_age
from stockroom.operators.ledger import stock_ledger
from stockroom.schemas import SUM_QTY, VALUE
from stockroom.sources.extract import collapse_prices
from stockroom.sources.tables import Tables


def monthly_movement_summary(t: Tables) -> DataFrame:
    """Row count and in and out totals per store, month and movement type (dated rows only)."""
    led = stock_ledger(t).filter(F.col("txn_date").isNotNull())
    return led.groupBy("store_code", month_start().alias("month"), "source_type").agg(
        F.count("*").alias("row_count"),
        F.sum("in_qty").cast(SUM_QTY).alias("in_qty"),
        F.sum("out_qty").cast(SUM_QTY).alias("out_qty"),
    )


def _months(first_month: dt.date, last_month: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """First days of both months and the last day of the later one."""
    first, last = first_month.replace(day=1), last_month.replace(day=1)
    return first, last, dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1) - dt.timedelta(days=1)


def _batch_months(t: Tables, first: dt.date, last_end: dt.date) -> DataFrame:
    """``store_code, sal_barcode, month, net``: movements up to ``last_end``; those before ``first`` roll into it."""
    led = stock_ledger(t).filter(F.col("txn_date") <= F.lit(last_end))
    month = F.greatest(month_start(), F.lit(first))
    return led.groupBy("store_code", "sal_barcode", month.alias("month")).agg(
        F.sum(F.col("in_qty") - F.col("out_qty")).alias("net")
    )


def _store_months(t: Tables, per_batch: DataFrame) -> DataFrame:
    """``store_code, month, net, net_value, priced``: monthly changes per store at current prices."""
    prices = collapse_prices(t.product_stock).select("sal_barcode", "cpu")
    return per_batch.join(prices, "sal_barcode", "left").groupBy("store_code", "month").agg(
        F.sum("net").alias("net"),
        F.sum((F.col("net").cast("decimal(19,4)") * F.col("cpu"))).alias("net_value"),
        F.count("cpu").alias("priced"),
    )


def _month_ends(monthly: DataFrame, last: dt.date, values: dict[str, tuple[str, str]]) -> DataFrame:
    """Running totals of monthly changes at every month end up to ``last``.

    ``values`` maps each value column to its changes and to the changes in the number of batches with a
    price; without any such batch the value is NULL.
    """
    # Running totals over the months that have movements, then each such month is carried forward to
    # every month end before the store's next movement month (or the last month): one chain, no grid
    # joined back, so the ledger is read once. Partitions hold one row per store and moving month.
    w = Window.partitionBy("store_code").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried_until = F.coalesce(F.add_months(F.lead("month").over(w), -1), F.lit(last))
    totals = [
        F.when(F.sum(priced).over(upto) > 0, F.coalesce(F.sum(change).over(upto), F.lit(0))).cast(VALUE).alias(name)
        for name, (change, priced) in values.items()
    ]
    return (
        monthly.select("store_code", "month", carried_until.alias("until"), qty(F.sum("net").over(upto)).alias("on_hand_qty"), *totals)
        .select(F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("m"), "store_code", "on_hand_qty", *values)
        .select(F.last_day("m").alias("month_end"), "store_code", "on_hand_qty", *values)
    )


def month_end_positions(t: Tables, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """On-hand quantity and cost value per store at every month end from ``first_month`` to ``last_month``.

    Because each batch's price is its current master price, the value at a month end is the running sum
    of monthly ``net * cpu``; quantities and values are therefore accumulated over monthly store totals,
    never over a batch-by-month grid. Movements before the first month roll into it; later ones are
    ignored. A store appears from the first month end after its first movement.
    """
    first, last, last_end = _months(first_month, last_month)
    monthly = _store_months(t, _batch_months(t, first, last_end))
    return _month_ends(monthly, last, {"on_hand_cost_value": ("net_value", "priced")})


def _cost_periods(t: Tables, first: dt.date, last: dt.date, last_end: dt.date) -> DataFrame:
    """``sal_barcode, cost_from, cost_until, cost``: months at whose end a batch had that unit cost.

    The latest receipt up to a month end sets the cost (the largest of its day); before any, the price feed does.
    """
    receipts = t.purchase_rcv_details.filter(
        status_passes(("REJECTED", "PENDING")) & F.col("cpu").isNotNull() & (F.col("txn_date") <= F.lit(last_end)))
    received = receipts.groupBy("sal_barcode", F.greatest(month_start(), F.lit(first)).alias("cost_from")).agg(
        F.max(F.struct("txn_date", "cpu"))["cpu"].alias("cost"))
    feed = collapse_prices(t.product_stock).filter("cpu is not null").select(
        "sal_barcode", F.add_months(F.lit(first), -1).alias("cost_from"), F.col("cpu").alias("cost"))
    following = F.lead("cost_from").over(Window.partitionBy("sal_barcode").orderBy("cost_from"))
    return received.unionByName(feed).withColumn("cost_until", F.coalesce(F.add_months(following, -1), F.lit(last)))


def past_price_valuation(t: Tables, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Each store's stock at every month end, at current unit costs and at those of that time.

    A batch's balance and its cost each hold for a period of months. Where two periods overlap, their
    product enters the store's value at the start and leaves it after the end, so values are running sums
    of monthly changes, as in :func:`month_end_positions`, and no batch is repeated for every month.
    """
    first, last, last_end = _months(first_month, last_month)
    per_batch = _batch_months(t, first, last_end)
    w = Window.partitionBy("store_code", "sal_barcode").orderBy("month")
    held = per_batch.select(
        "store_code", "sal_barcode", "month", F.coalesce(F.add_months(F.lead("month").over(w), -1), F.lit(last)).alias("until"),
        qty(F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("balance"))
    costs = _cost_periods(t, first, last, last_end)
    worth = value("balance", "cost")
    enters = F.struct(F.greatest("month", "cost_from").alias("month"), worth.alias("past_value"), F.lit(1).alias("past_priced"))
    leaves = F.struct(F.add_months(F.least("until", "cost_until"), 1).alias("month"), (-worth).alias("past_value"),
                      F.lit(-1).alias("past_priced"))
    changes = held.join(costs, "sal_barcode").filter("month <= cost_until and cost_from <= until").select(
        "store_code", F.inline(F.array(enters, leaves))).filter(F.col("month") <= F.lit(last))
    past = changes.groupBy("store_code", "month").agg(F.sum("past_value").alias("past_value"), F.sum("past_priced").alias("past_priced"))
    both = _store_months(t, per_batch).unionByName(past, allowMissingColumns=True)
    monthly = both.groupBy("store_code", "month").agg(*[F.sum(c).alias(c) for c in both.columns[2:]])
    return _month_ends(monthly, last, {"current_cost_value": ("net_value", "priced"), "past_cost_value": ("past_value", "past_priced")})


def stock_age_quantiles(t: Tables, as_of, stores=None, accuracy: int = 10_000) -> DataFrame:
    """Per store: number of batches with a cycle and approximate median and 90th percentile of their age.

    ``percentile_approx`` keeps a bounded sketch per store, so a store with most of the batches costs
    no more memory than any other; rank error is at most ``1 / accuracy`` of the store's batches.
    """
    ages = batch_stock_age(t, as_of, stores)
    return ages.groupBy("store_code").agg(
        F.count("*").alias("batches"),
        F.percentile_approx("stock_age_days", [0.5, 0.9], accuracy).alias("_q"),
    ).select("store_code", "batches", F.col("_q")[0].cast("bigint").alias("p50"),
             F.col("_q")[1].cast("bigint").alias("p90"))


def approx_moved_batches(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct batches with a non-zero movement per store and month.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): small groups are counted in the sketch's
    exact list and set modes, large ones with a relative standard error of about ``1.04 / 2**(k/2)``
    (0.8% at the default ``k = 14``), in a few kilobytes per group whatever its size. Partial sketches are
    built map-side, so a store or batch with a large share of the rows costs no skewed task.
    """
    led = stock_ledger(t).filter(F.col("txn_date").isNotNull())
    moved = (F.col("in_qty") != 0) | (F.col("out_qty") != 0)
    batch = F.when(moved, F.concat_ws("\u0000", "barcode", "sal_barcode"))
    return led.groupBy("store_code", month_start().alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(batch, lg_config_k)), F.lit(0))
        .cast("double").alias("moved_batches")
    )
