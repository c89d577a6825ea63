"""Time in stock: daily running balances, stock cycles, islands and ages.

The functions are generic over the key columns so that the same logic serves batches
(``store_code, barcode, sal_barcode``) and any other grain. Cycles come from one window pass over the
daily balance (no self-join), and item ages from merging batch cycles into islands (no exploding of
intervals into days). After daily netting a key has at most one row per day, which bounds every window
partition regardless of how many raw rows a hot batch has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.columns import coalesce_zero, qty
from stockroom.operators.ledger import ledger_upto
from stockroom.sources.tables import Tables

K = ("store_code", "barcode", "sal_barcode")
ITEM = ("store_code", "barcode")


def net_by_day(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, txn_date, net_qty``: ledger rows up to ``as_of`` netted per batch and day."""
    return ledger_upto(t, as_of, stores).groupBy(*K, "txn_date").agg(F.sum(F.col("in_qty") - F.col("out_qty")).alias("net_qty"))


def daily_net(t: Tables, as_of, stores=None) -> DataFrame:
    """:func:`net_by_day`, partitioned by item.

    The netted rows are hash-partitioned by item, so windows and groupings by batch or by item that
    follow (running balances, cycles, islands, ages) need no further shuffle.
    """
    return net_by_day(t, as_of, stores).repartition(*ITEM)


def running_balance_of(daily: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """Add ``running_balance``: the sum of ``net_qty`` over the key's days up to and including this one."""
    w = (
        Window.partitionBy(*keys)
        .orderBy("txn_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_balance", F.sum("net_qty").over(w))


def cycles_of(balances: DataFrame, as_of, keys: Sequence[str] = K) -> DataFrame:
    """``keys, cycle_start, cycle_end`` from day rows carrying ``running_balance``.

    A cycle starts on a day whose balance is above zero while the previous day row's is not (or there is
    none) and ends on the next day row at or below zero, that day included, or on ``as_of``. Only the
    rows where the in-stock flag changes are kept, so the end of a cycle is the next kept row.
    """
    w = Window.partitionBy(*keys).orderBy("txn_date")
    in_stock = F.col("running_balance") > 0
    changes = (
        balances.select(*keys, "txn_date", in_stock.alias("in_stock"))
        .withColumn("was_in_stock", F.lag("in_stock", 1, False).over(w))
        .filter(F.col("in_stock") != F.col("was_in_stock"))
    )
    return (
        changes.withColumn("next_change", F.lead("txn_date").over(w))
        .filter("in_stock")
        .select(
            *keys,
            F.col("txn_date").alias("cycle_start"),
            F.coalesce(F.col("next_change"), F.lit(as_of)).alias("cycle_end"),
        )
    )


def age_of(cycles: DataFrame, keys: Sequence[str] = K) -> DataFrame:
    """``keys, first_stock_date, last_stock_date, stock_age_days`` (inclusive days over all cycles)."""
    return cycles.groupBy(*keys).agg(
        F.min("cycle_start").alias("first_stock_date"),
        F.max("cycle_end").alias("last_stock_date"),
        F.sum(F.datediff("cycle_end", "cycle_start") + 1).cast("bigint").alias("stock_age_days"),
    )


def islands_of(cycles: DataFrame, keys: Sequence[str] = ITEM, tie: str = "sal_barcode") -> DataFrame:
    """``keys, island_start, island_end``: cycles merged when they overlap or touch (next day).

    Cycles are ordered by start, end and ``tie``; a new island begins when a cycle starts more than one
    day after the latest end seen so far. The running maximum handles any nesting of intervals.
    """
    w = Window.partitionBy(*keys).orderBy("cycle_start", "cycle_end", tie)
    prev_end = F.max("cycle_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.col("cycle_start") > F.date_add(prev_end, 1)), 1).otherwise(0)
    island = F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        cycles.withColumn("is_start", starts)
        .withColumn("island", island)
        .groupBy(*keys, "island")
        .agg(F.min("cycle_start").alias("island_start"), F.max("cycle_end").alias("island_end"))
        .drop("island")
    )


def island_age_of(islands: DataFrame, keys: Sequence[str] = ITEM) -> DataFrame:
    """``keys, stock_age_days``: total inclusive days over the islands."""
    return islands.groupBy(*keys).agg(
        F.sum(F.datediff("island_end", "island_start") + 1).cast("bigint").alias("stock_age_days")
    )


def mark_cycles(days: DataFrame, as_of) -> DataFrame:
    """Add ``balance``, ``last`` (whether it is the batch's last row) and, on the row that closes a cycle, its dates.

    ``days`` has ``K, txn_date, net_qty``, one row per batch and day. A cycle closes on the first day at or below zero
    after a positive day, or on the batch's last row while still positive (``cycle_end`` is ``as_of`` then). Its
    ``cycle_start`` is the latest start seen so far: all windows share one ascending order.
    """
    date = F.col("txn_date")
    by_date = Window.partitionBy(*K).orderBy(date.asc_nulls_first())
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bal, last = F.col("balance"), F.col("next_date").isNull()
    prev = bal - coalesce_zero("net_qty")
    closes, open_at_end = (bal <= 0) & (prev > 0), (bal > 0) & last
    return (
        days.withColumns({"balance": F.sum("net_qty").over(running), "next_date": F.lead(date).over(by_date)})
        .withColumn("last_start", F.max(F.when((bal > 0) & (prev <= 0), date)).over(running))
        .withColumns({
            "last": last,
            "cycle_start": F.when(closes | open_at_end, F.col("last_start")),
            "cycle_end": F.when(closes, date).when(open_at_end, F.lit(as_of)),
        })
        .drop("next_date", "last_start")
    )


def add_item_days(rows: DataFrame) -> DataFrame:
    """Add ``item_days``: the days on which any batch of the row's item was in stock, from rows that may hold a cycle.

    With an item's cycles sorted by start, each adds the days after the latest end seen before it.
    """
    item, start = Window.partitionBy(*ITEM), F.col("cycle_start")
    by_cycle = item.orderBy(start.asc_nulls_last(), F.col("cycle_end").asc_nulls_last(), "sal_barcode")
    seen_end = F.max("cycle_end").over(by_cycle.rowsBetween(Window.unboundedPreceding, -1))
    new_days = F.greatest(F.datediff("cycle_end", F.greatest(seen_end, F.date_sub(start, 1))), F.lit(0))
    return rows.withColumn("new_days", F.when(start.isNotNull(), new_days)).withColumn(
        "item_days", F.sum("new_days").over(item)).drop("new_days")


def running_balance(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, txn_date, net_qty, running_balance`` on days with ledger rows up to ``as_of``."""
    out = running_balance_of(daily_net(t, as_of, stores))
    return out.select(*K, "txn_date", qty("net_qty").alias("net_qty"),
                      qty("running_balance").alias("running_balance"))


def stock_cycles(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, cycle_start, cycle_end``: each period a batch was in stock in a store."""
    return cycles_of(running_balance_of(daily_net(t, as_of, stores)), as_of)


def batch_stock_age(t: Tables, as_of, stores=None) -> DataFrame:
    """``K, first_stock_date, last_stock_date, stock_age_days``; batches without a cycle have no row."""
    return age_of(stock_cycles(t, as_of, stores))


def stock_islands(t: Tables, as_of, stores=None) -> DataFrame:
    """``store_code, barcode, island_start, island_end``: an item's batch cycles merged."""
    return islands_of(stock_cycles(t, as_of, stores))


def item_stock_age(t: Tables, as_of, stores=None) -> DataFrame:
    """``store_code, barcode, stock_age_days``: days on which any batch of the item was in stock."""
    return island_age_of(stock_islands(t, as_of, stores))


def continue_ages(t: Tables, as_of, state: DataFrame | None = None, since=None) -> DataFrame:
    """Ages of every batch on ``as_of``, continued from their ``state`` on the date ``since``.

    Returns ``K, state_date, balance, first_stock_date, last_stock_date, stock_age_days, item_age_days``, which is the
    state on ``as_of``; dates are NULL for a batch that was never in stock. Only movements after ``since`` are
    used. Without a state all movements are.

    A period that was open on ``since`` goes on from the next day, so days before and after simply add up, for a
    batch as for its item.
    """
    days = net_by_day(t, as_of)
    kept = ("first_stock_date", "last_stock_date", "stock_age_days", "item_age_days")
    if state is None:
        days = days.withColumns({f"old_{c}": F.lit(None).cast("date" if c.endswith("date") else "bigint") for c in kept})
    else:
        opening = state.select(*K, F.lit(since).cast("date").alias("txn_date"), F.col("balance").alias("net_qty"),
                               *[F.col(c).alias(f"old_{c}") for c in kept])
        days = days.filter(F.col("txn_date") > F.lit(since)).unionByName(opening, allowMissingColumns=True)
    rows = mark_cycles(days.repartition(*ITEM), as_of)
    start, end = F.col("cycle_start"), F.col("cycle_end")
    if state is not None:
        # Days up to the state's date are in its totals already.
        rows = rows.withColumn("cycle_start", F.greatest(start, F.date_add(F.lit(since), 1))).withColumn(
            "cycle_start", F.when(end >= start, start)).withColumn("cycle_end", F.when(start.isNotNull(), end))
    upto = Window.partitionBy(*K).orderBy(F.col("txn_date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = {
        "first_stock_date": F.min(start), "last_stock_date": F.max(end), "stock_age_days": F.sum(F.datediff(end, start) + 1),
        **{f"old_{c}": F.max(f"old_{c}") for c in kept}}
    rows = rows.select(*K, "balance", "last", start, end, *[total.over(upto).alias(c) for c, total in totals.items()])
    ages = add_item_days(rows.filter(F.col("last") | start.isNotNull())).withColumn(
        "old_item_days", F.max("old_item_age_days").over(Window.partitionBy(*ITEM))).filter("last")
    both = lambda new, old: (F.coalesce(new, F.lit(0)) + F.coalesce(old, F.lit(0))).cast("bigint")
    return ages.select(
        *K, F.lit(as_of).cast("date").alias("state_date"), qty("balance").alias("balance"),
        F.coalesce("old_first_stock_date", "first_stock_date").alias("first_stock_date"),
        F.coalesce("last_stock_date", "old_last_stock_date").alias("last_stock_date"),
        both("stock_age_days", "old_stock_age_days").alias("stock_age_days"),
        both("item_days", "old_item_days").alias("item_age_days"))
