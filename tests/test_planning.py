"""Turnover, arrival age, replenishment and forecast, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import batch, data_dir, day, make_tables
from stockroom.operators import planning
from stockroom.sources.tables import Tables

STORES = [{"store_code": c, "store_name": f"Shop {c}"} for c in ("A", "B", "W")]


def bought(store, n, txn_date, code="I1-a"):
    return {"store_code": store, "txn_date": txn_date, "pur_qty": n, **batch(code)}


def sold(store, n, txn_date, code="I1-a", returned=0):
    return {"store_code": store, "txn_date": txn_date, "sale_qty": n, "rtn_qty": returned, **batch(code)}


def test_turnover_averages_every_day(spark):
    t = make_tables(spark, store_master=STORES, product_file=[{"barcode": "I1", "category": "Toys"}],
                    purchase_rcv_details=[bought("A", 4, dt.date(2023, 12, 1)), bought("A", 9, day(2), "unknown-a")],
                    sale=[sold("A", 3, day(3)), sold("A", 0, day(4), returned=1), sold("B", 1, day(1))])
    rows = {r.store_code: r for r in planning.stock_turnover(t, day(1), day(4)).collect()}
    # End-of-day balances of store A: 4, 4, 1, 2.
    assert (rows["A"].lt_sale_qty, rows["A"].avg_on_hand_qty, rows["A"].turnover) == (2, 2.75, pytest.approx(2 / 2.75))
    assert (rows["B"].avg_on_hand_qty, rows["B"].turnover) == (-1.0, None)


def test_arrival_age_keeps_the_newest_arrivals(spark):
    as_of = dt.date(2024, 12, 31)
    t = make_tables(spark, product_stock=[{"barcode": "I1", "sal_barcode": "I1-a", "cpu": "2.5"}],
                    purchase_rcv_details=[bought("A", 5, as_of - dt.timedelta(n)) for n in (90, 91, 400)],
                    sale=[sold("A", 3, as_of), sold("B", 0, as_of, returned=1, code="I2-a")],
                    inv_tracking_summary=[{"store_code": "C", "txn_date": as_of, "adj_qty": -1, **batch("I1-a")}])
    rows = {r.store_code: tuple(r)[3:] for r in planning.stock_arrival_age(t, as_of).collect()}
    assert rows == {"A": (12, 5, 5, 0, 2, Decimal("2.5"), 5), "B": (1, 1, 0, 0, 0, None, None)}


def test_replenishment_serves_the_largest_need_first(spark):
    t = make_tables(spark, store_master=[*STORES, STORES[0]],
                    purchase_rcv_details=[bought("W", 6, day(1)), bought("A", 5, day(1)), bought("B", 4, day(1))],
                    sale=[sold("A", 5, day(9)), sold("B", 4, day(9)), sold("closed", 9, day(9)), sold("A", 1, day(9), "I2-a")])
    rows = {(r.store_code, r.barcode): tuple(r)[2:] for r in planning.replenishment_plan(t, day(20), "W").collect()}
    # Stores A and B sold out; item I2 is below zero, which counts as no stock.
    assert rows == {("A", "I1"): (5, 6, 5), ("B", "I1"): (4, 6, 1), ("A", "I2"): (1, 0, 0)}


def test_forecast_ignores_later_sales_and_beats_simple_guesses(spark):
    t, as_of = Tables.from_dir(spark, data_dir("sf0.01")), dt.date(2026, 6, 30)
    found = planning.demand_forecast(t, as_of)
    known = t.with_frames(sale=t.sale.filter(F.col("txn_date") <= F.lit(as_of)))
    assert found.exceptAll(planning.demand_forecast(known, as_of)).isEmpty()
    after = planning.recent_sales(t, as_of + dt.timedelta(28), 28).groupBy("store_code", "barcode").agg(
        F.greatest(F.sum("net").cast("double"), F.lit(0.0)).alias("actual"))
    rows = found.join(after, ["store_code", "barcode"], "left").fillna(0.0, ["actual"])

    def error(guess):
        return F.avg(F.pow(F.log1p(guess) - F.log1p("actual"), F.lit(2)))

    model, nothing, repeat = rows.agg(error(F.col("forecast_qty")), error(F.lit(0.0)), error(
        F.greatest(F.col("recent_qty").cast("double"), F.lit(0.0)))).first()
    assert model < nothing and model < repeat


def test_forecast_without_older_sales(spark):
    t = make_tables(spark, sale=[sold("A", 26, day(9)), sold("B", 0, day(9), returned=2)])
    rows = {r.store_code: (r.recent_qty, round(r.forecast_qty, 6)) for r in planning.demand_forecast(t, day(20)).collect()}
    assert rows == {"A": (26, 2.0), "B": (-2, 0.0)}
    assert planning.demand_forecast(make_tables(spark), day(20)).isEmpty()
