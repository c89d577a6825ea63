"""Store reports for many dates at once, from stored monthly totals.

A month end needs no movements at all: its balances, sales and the last day's movement are stored. Any other
date needs its own month's movements up to that day. Stock in transit depends on documents that may be open
for years, so transfers are read from the start, once for all dates.

Totals are sums, so each stored month, movement or open transfer is one line that names the dates on which it counts.
Lines are shuffled, joined and priced once, whatever the number of dates, and multiplied by dates only in the last sum.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import coalesce_zero, qty, status_passes
from stockroom.operators.balances import DOC_BATCH, K
from stockroom.operators.ledger import stock_ledger
from stockroom.operators.reports import measure_sums
from stockroom.operators.valuation import ITEM, PositionTotals, valued_rows
from stockroom.sources.tables import Tables


def is_month_end(day: dt.date) -> bool:
    return day.day == calendar.monthrange(day.year, day.month)[1]


def _dates(dates: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(d).cast("date") for d in dates])


def pending_on(t: Tables, dates: Sequence[dt.date]) -> DataFrame:
    """``K, report_dates, pending``: what each transfer line had in transit, with the dates of each quantity.

    A line counts from its dispatch on, with 0 once it is received.
    """
    def sums(quantity: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("txn_date") <= F.lit(d), F.col(quantity))) for d in dates])

    latest = F.col("txn_date") <= F.lit(max(dates))
    sent = t.store_delivery_details.filter(latest & status_passes(("REJECTED",))).groupBy(*DOC_BATCH, "delivery_to").agg(
        sums("del_qty").alias("sent"))
    got = t.store_delivery_receive.filter(latest).groupBy(*DOC_BATCH).agg(sums("rcv_qty").alias("got"))
    lines = sent.join(got, list(DOC_BATCH), "left").withColumn("got", F.coalesce("got", F.array_repeat(F.lit(None), len(dates))))
    open_qty = F.zip_with("sent", "got", lambda s, g: F.when(s.isNotNull(), qty(F.greatest(s - F.coalesce(g, F.lit(0)), F.lit(0)))))
    each = lines.select(F.col("delivery_to").alias("store_code"), "barcode", "sal_barcode", open_qty.alias("open")).select(
        "*", F.explode(F.array_distinct("open")).alias("pending")).filter("pending is not null")
    return each.select(*K, F.filter(_dates(dates), lambda d: F.element_at(
        "open", F.array_position(_dates(dates), d).cast("int")) == F.col("pending")).alias("report_dates"), "pending")


def lines_on(t: Tables, dates: Sequence[dt.date], movements: Tables, always_list=()) -> PositionTotals:
    """Listed report inputs with the dates on which they count (``report_dates``): a batch's totals on a date are their sums.

    They come from the stored totals of ``t`` and from ``movements`` of months that have not ended.
    """
    # The month end whose totals each date starts from: its own, or the one before.
    starts = [d if is_month_end(d) else d.replace(day=1) - dt.timedelta(days=1) for d in dates]
    points = F.array(*[F.struct(F.lit(d).alias("report_date"), F.lit(s).alias("start")) for d, s in zip(dates, starts)])
    lines = t.month_end_balances.filter(F.col("month_end") <= F.lit(max(starts))).select(
        *K, "month_end", F.col("closing_qty").alias("opening"), F.col("closing_qty").alias("on_hand"), "last_day_qty",
        F.col("sold_qty").alias("sold"), "moved", F.lit(None).cast("array<date>").alias("report_dates"))
    within = [d for d in dates if not is_month_end(d)]
    if within:
        day, net = F.col("txn_date"), F.col("in_qty") - F.col("out_qty")
        reached = F.filter(_dates(within), lambda d: (day >= F.trunc(d, "month")) & (day <= d))
        lines = lines.unionByName(stock_ledger(movements).filter(
            day.between(F.lit(min(within).replace(day=1)), F.lit(max(within)))).groupBy(*K, "txn_date").agg(
            qty(F.sum(net)).alias("on_hand"), qty(F.sum(F.when(F.col("source_type") == "SALE", -net))).alias("sold"),
            F.bool_or((F.col("in_qty") != 0) | (F.col("out_qty") != 0)).alias("moved")).select(
            *K, F.col("on_hand").alias("opening"), "on_hand", F.when(F.array_contains(reached, day), F.col("on_hand")).alias("last_day_qty"),
            "sold", "moved", reached.alias("report_dates"), day.alias("last_day")), allowMissingColumns=True)
    lines = lines.unionByName(pending_on(t, dates), allowMissingColumns=True).repartition(*ITEM)

    # A month's totals count until the batch's next month.
    following = F.lag("month_end").over(Window.partitionBy(*K).orderBy(F.col("month_end").desc_nulls_last()))
    valid = F.filter(points, lambda p: (p["start"] >= F.col("month_end")) & F.coalesce(p["start"] < F.col("following"), F.lit(True)))
    last_day = F.coalesce("month_end", "last_day") if within else F.col("month_end")
    moved_on = F.min(F.when(F.col("moved"), F.array_min("report_dates"))).over(Window.partitionBy(*ITEM))
    listed_dates = F.filter("report_dates", lambda d: F.col("store_code").isin(list(always_list)) | F.coalesce(d >= F.col("moved_on"), F.lit(False)))
    lines = lines.withColumn("following", following).withColumn(
        "report_dates", F.coalesce("report_dates", valid["report_date"])).withColumn("moved_on", moved_on).withColumn(
        "report_dates", listed_dates).withColumn("last_day", last_day).filter(F.size("report_dates") > 0)

    # What moved on a report date itself is not in that date's opening stock: a line of its own takes it off.
    names = {"opening": "opening_qty", "on_hand": "on_hand_qty", "pending": "pending_qty", "sold": "lt_sale_qty"}
    whole = F.struct("report_dates", *[qty(coalesce_zero(c)).alias(name) for c, name in names.items()])
    zero = qty(F.lit(0))
    less = F.struct(F.array("last_day").alias("report_dates"), qty(-F.col("last_day_qty")).alias("opening_qty"),
                    *[zero.alias(name) for name in list(names.values())[1:]])
    on_last_day = F.array_contains("report_dates", F.col("last_day")) & (F.col("last_day_qty") != 0)
    parts = lines.select(*K, F.explode(F.when(on_last_day, F.array(whole, less)).otherwise(F.array(whole))).alias("part"))
    return PositionTotals(parts.select(
        *K, "part.*", F.lit(True).alias("item_moved"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("stock_age_days", "item_stock_age_days")],
        *[F.lit(None).cast("date").alias(c) for c in ("first_stock_date", "last_sale_date")]))


def store_reports(t: Tables, dates: Sequence[dt.date], movements: Tables, always_list=()) -> DataFrame:
    """``report_date`` and the columns of the store report, for each of ``dates``; all valued at current prices."""
    rows = valued_rows(t, lines_on(t, sorted(set(dates)), movements, always_list))
    return rows.withColumn("report_date", F.explode("report_dates")).groupBy("report_date", "store_name").agg(*measure_sums())
