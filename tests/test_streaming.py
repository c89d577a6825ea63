"""Streaming jobs equal their batch counterparts, and restarts count nothing twice."""

import datetime as dt
import os

from builders import data_dir
from stockroom.checking import multiset_diff, normalise
from stockroom.operators import balances
from stockroom.plans import refresh, storage
from stockroom.schemas import FACTS
from stockroom.sources.tables import Tables
from stockroom.streaming import ledger_stream, refresh_stream

FAR = dt.date(9999, 12, 31)


def pattern(name):
    return os.path.join(data_dir("sf0.001"), f"{name}.parque[t]")


def same(a, b):
    diff = multiset_diff(normalise(a.collect()), normalise(b.collect()))
    assert not diff, diff


def test_ledger_balance_stream(spark, scratch_dir):
    paths = {f: pattern(f) for f in FACTS}
    sink, ck = storage.join(scratch_dir, "sink"), storage.join(scratch_dir, "ck")
    first = ledger_stream.ledger_balance_stream(spark, paths, sink, ck)
    t = Tables.from_dir(spark, data_dir("sf0.001"))
    same(first, balances.stock_qty(t, FAR))
    again = ledger_stream.ledger_balance_stream(spark, paths, sink, ck)
    same(again, balances.stock_qty(t, FAR))


def test_pending_stock_stream(spark, scratch_dir):
    args = (pattern("store_delivery_details"), pattern("store_delivery_receive"),
            storage.join(scratch_dir, "sink"), storage.join(scratch_dir, "ck"))
    got = ledger_stream.pending_stock_stream(spark, *args)
    t = Tables.from_dir(spark, data_dir("sf0.001"))
    same(got, balances.pending_stock(t, FAR))
    same(ledger_stream.pending_stock_stream(spark, *args), balances.pending_stock(t, FAR))


def test_refresh_stream_skips_committed_extracts(spark, scratch_dir):
    markers = storage.join(scratch_dir, "markers")
    row = [("x1", dt.date(2026, 12, 31), dt.datetime(2026, 12, 31, 6), data_dir("sf0.001"))]
    spark.createDataFrame(row, refresh_stream.MARKER_SCHEMA).write.json(storage.join(markers, "a"))
    spark.createDataFrame(row, refresh_stream.MARKER_SCHEMA).write.json(storage.join(markers, "b"))
    target, ck = storage.join(scratch_dir, "target"), storage.join(scratch_dir, "ck")
    seen = refresh_stream.refresh_stream(spark, storage.join(markers, "*", "*.json"), target, ck)
    assert seen == ["applied x1", "skipped x1"]
    assert refresh_stream.refresh_stream(spark, storage.join(markers, "*", "*.json"), target, ck) == []
    assert refresh.published(spark, target).seq == 1


def test_daily_sales_stream(spark, scratch_dir):
    from pyspark.sql import functions as F

    args = (pattern("sale"), storage.join(scratch_dir, "sink"), storage.join(scratch_dir, "ck"))
    got = ledger_stream.daily_sales_stream(spark, *args)
    sale = Tables.from_dir(spark, data_dir("sf0.001")).sale
    want = sale.groupBy("store_code", "txn_date").agg(
        (F.sum("sale_qty") - F.sum("rtn_qty")).cast("decimal(28,4)").alias("net_sold"), F.count("*").alias("lines"))
    same(got, want)
    same(ledger_stream.daily_sales_stream(spark, *args), want)


def test_change_log_snapshot(spark, scratch_dir):
    from stockroom.streaming import changelog

    paths = {f: pattern(f) for f in FACTS}
    sink, ck = storage.join(scratch_dir, "sink"), storage.join(scratch_dir, "ck")
    before = ledger_stream.ledger_balance_stream(spark, paths, sink, ck)
    rows = normalise(before.collect())
    upto = changelog.snapshot(spark, sink, ledger_stream.K, ["stock_qty"], ledger_stream.BALANCE_SCHEMA)
    assert upto is not None
    after = changelog.current(spark, sink, ledger_stream.K, ["stock_qty"], ledger_stream.BALANCE_SCHEMA)
    assert not multiset_diff(normalise(after.collect()), rows)
