"""Approximate summaries stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from builders import data_dir
from stockroom.operators import ageing, ledger, trends
from stockroom.plans import jobs
from stockroom.sources.tables import Tables


def test_stock_age_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    t = Tables.from_dir(spark, folder)
    got = {r.store_code: r for r in jobs.stock_age_quantiles(spark, folder).collect()}
    ages = ageing.batch_stock_age(t, jobs.REPORT_DATE)
    per_store = {}
    for r in ages.select("store_code", "stock_age_days").collect():
        per_store.setdefault(r.store_code, []).append(r.stock_age_days)
    assert set(got) == set(per_store)
    for store, values in per_store.items():
        values.sort()
        n = len(values)
        assert got[store].batches == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, got[store].p50), (0.9, got[store].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (store, q)


def test_approx_moved_batches_within_five_percent(spark):
    folder = data_dir("sf0.01")
    t = Tables.from_dir(spark, folder)
    got = {(r.store_code, r.month): r.moved_batches for r in trends.approx_moved_batches(t).collect()}
    led = ledger.stock_ledger(t).filter(F.col("txn_date").isNotNull())
    moved = (F.col("in_qty") != 0) | (F.col("out_qty") != 0)
    exact = led.groupBy("store_code", F.trunc("txn_date", "month").alias("month")).agg(
        F.count_distinct(F.when(moved, F.struct("barcode", "sal_barcode"))).alias("n"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        est = got[(r.store_code, r.month)]
        assert abs(est - r.n) <= 0.05 * r.n, (r, est)
