"""Buying and clearance decisions: turnover, age of stock by arrival, replenishment and demand forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import coalesce_zero, qty, value
from stockroom.operators.balances import K, opening_onhand, pending_stock
from stockroom.operators.ledger import ledger_upto
from stockroom.operators.quality import require_unique
from stockroom.schemas import QTY
from stockroom.sources.extract import collapse_prices
from stockroom.sources.tables import Tables

FORECAST_DAYS = 28
FORECAST_BLOCKS = 13


def stock_turnover(t: Tables, start, as_of) -> DataFrame:
    """Lifetime sales over average daily on-hand stock per store and category, to spot slow movers.

    A movement counts in the balance of every day from its date (or ``start``) to ``as_of``, so the mean
    over all days is one weighted sum of the movements and no calendar is built. ``turnover`` is NULL when
    the mean is zero or below. Only known stores and items count; a repeated master code raises.
    """
    require_unique([("store_master", t.store_master, "store_code"), ("product_file", t.product_file, "barcode")])
    first, last = F.lit(start).cast("date"), F.lit(as_of).cast("date")
    net = F.col("in_qty") - F.col("out_qty")
    days = F.datediff(last, F.greatest("txn_date", first)) + 1
    items = ledger_upto(t, as_of).groupBy("store_code", "barcode").agg(
        F.sum(net * days).alias("stock_days"),
        F.sum(F.when(F.col("source_type") == "SALE", -net).otherwise(0)).alias("sold"),
    )
    known = items.join(t.product_file.select("barcode", "category"), "barcode").join(t.store_master, "store_code")
    totals = known.groupBy("store_code", "store_name", "category").agg(
        qty(F.sum("sold")).alias("lt_sale_qty"),
        (F.sum("stock_days").cast("double") / (F.datediff(last, first) + 1)).alias("avg_on_hand_qty"),
    )
    turnover = F.when(F.col("avg_on_hand_qty") > 0, F.col("lt_sale_qty").cast("double") / F.col("avg_on_hand_qty"))
    return totals.withColumn("turnover", turnover)


def stock_arrival_age(t: Tables, as_of) -> DataFrame:
    """Split each batch's stock on hand by the age of its arrivals, to value old stock for write-downs.

    Older units are taken to leave first, so the newest arrivals are still there. Each age class holds what
    arrived in it, as far as the newer classes leave stock to explain; the rest counts as over 365 days old.
    Arrivals are totalled per class before the shuffle, so a batch with many movements needs no ordering.
    """
    age = F.datediff(F.lit(as_of).cast("date"), "txn_date")
    arrived = {"qty_0_90": age <= 90, "qty_91_180": age.between(91, 180), "qty_181_365": age.between(181, 365)}
    rows = ledger_upto(t, as_of).groupBy(*K).agg(
        qty(F.sum(F.col("in_qty") - F.col("out_qty"))).alias("on_hand_qty"),
        *[coalesce_zero(qty(F.sum(F.when(within & (F.col("in_qty") > 0), F.col("in_qty"))))).alias(name)
          for name, within in arrived.items()],
    ).filter("on_hand_qty > 0")
    rest, classes = F.col("on_hand_qty"), []
    for name in arrived:
        part = qty(F.least(rest, F.col(name)))
        classes.append(part.alias(name))
        rest = qty(rest - part)
    prices = collapse_prices(t.product_stock).select("sal_barcode", "cpu")
    return rows.select(*K, "on_hand_qty", *classes, rest.alias("qty_over_365")).join(
        prices, "sal_barcode", "left").select(
        *K, "on_hand_qty", *arrived, "qty_over_365", "cpu", value("qty_over_365", "cpu").alias("old_cost_value"))


def recent_sales(t: Tables, as_of, days: int) -> DataFrame:
    """Sale rows of the last ``days`` days, ``as_of`` included, with the net units of each row."""
    last = F.lit(as_of).cast("date")
    recent = t.sale.filter((F.col("txn_date") <= last) & (F.col("txn_date") > F.date_sub(last, days)))
    return recent.select("store_code", "barcode", "txn_date", (F.col("sale_qty") - F.col("rtn_qty")).alias("net"))


def replenishment_plan(t: Tables, as_of, warehouse: str, days: int = 28) -> DataFrame:
    """Share the warehouse's stock among stores that lately sold more of an item than they hold.

    The largest need is served first (ties: smaller store code). Stock counts what is on its way; a batch
    with a negative balance counts as none. An item's window holds one row per store at most.
    """
    zero = F.lit(0).cast(QTY)
    stock = opening_onhand(t, as_of).select("store_code", "barcode", F.greatest("onhand_qty", zero).alias("stock"))
    coming = pending_stock(t, as_of).filter(F.col("store_code") != warehouse).select(
        "store_code", "barcode", F.col("pending_stock").alias("stock"))
    sold = recent_sales(t, as_of, days).select("store_code", "barcode", F.col("net").alias("demand"))
    parts = [stock, coming, sold]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("store_code", "barcode").agg(
        coalesce_zero(qty(F.sum("stock"))).alias("stock"), coalesce_zero(qty(F.sum("demand"))).alias("demand"))
    item = Window.partitionBy("barcode")
    held = F.when(F.col("store_code") == warehouse, F.col("stock"))
    needs = (
        rows.withColumn("available_qty", coalesce_zero(F.sum(held).over(item).cast(QTY)))
        .withColumn("need_qty", qty(F.col("demand") - F.col("stock")))
        .filter((F.col("need_qty") > 0) & (F.col("store_code") != warehouse))
        .join(t.store_master.select("store_code"), "store_code", "left_semi")
    )
    before = item.orderBy(F.desc("need_qty"), "store_code").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.col("available_qty") - coalesce_zero(F.sum("need_qty").over(before)), zero)
    return needs.select("store_code", "barcode", "need_qty", "available_qty",
                        qty(F.least("need_qty", left)).alias("ship_qty"))


def _with_lags(blocks: DataFrame, shift: int) -> DataFrame:
    """Regression inputs from the 13 four-week blocks that start ``shift`` blocks ago, on a log scale."""
    past = [F.greatest(F.col(f"b{i + shift}"), F.lit(0.0)) for i in range(FORECAST_BLOCKS)]
    return blocks.withColumns({
        "last_block": F.log1p(past[0]),
        "last_quarter": F.log1p(sum(past[:3]) / 3),
        "whole_year": F.log1p(sum(past) / FORECAST_BLOCKS),
        "year_ago": F.log1p(past[-1]),
    })


def demand_forecast(t: Tables, as_of) -> DataFrame:
    """Net units expected to sell per store and item in the four weeks after ``as_of``.

    A linear regression learns, on a log scale, how the latest four weeks followed from the 52 weeks before
    them (last four weeks, last quarter, whole year, same weeks a year ago), then looks one step ahead.
    It is fitted by Spark when the report is built; with no older sales the yearly mean is the forecast.
    One row per store and item with a sale row in the last 364 days. Units are summed per four weeks first, so
    that a task holds one exact sum at a time instead of one per four weeks of the year for each item.
    """
    block = F.floor(F.datediff(F.lit(as_of).cast("date"), "txn_date") / FORECAST_DAYS)
    sums = recent_sales(t, as_of, FORECAST_DAYS * (FORECAST_BLOCKS + 1)).groupBy(
        "store_code", "barcode", block.alias("block")).agg(F.sum("net").alias("units"))
    units = F.col("units").cast("double")
    blocks = sums.groupBy("store_code", "barcode").agg(
        coalesce_zero(qty(F.max(F.when(F.col("block") == 0, F.col("units"))))).alias("recent_qty"),
        F.min("block").alias("newest"), F.max("block").alias("oldest"),
        *[F.coalesce(F.max(F.when(F.col("block") == i, units)), F.lit(0.0)).alias(f"b{i}") for i in range(FORECAST_BLOCKS + 1)],
    )
    features = VectorAssembler(inputCols=["last_block", "last_quarter", "whole_year", "year_ago"], outputCol="features")
    past = _with_lags(blocks.filter("oldest > 0"), 1).withColumn("label", F.log1p(F.greatest("b0", F.lit(0.0))))
    now = _with_lags(blocks.filter(F.col("newest") < FORECAST_BLOCKS), 0)
    if past.isEmpty():
        log_units = now.withColumn("prediction", F.col("whole_year"))
    else:
        model = LinearRegression(regParam=1e-3, solver="normal").fit(features.transform(past))
        log_units = model.transform(features.transform(now))
    return log_units.select("store_code", "barcode", "recent_qty",
                            F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_qty"))
