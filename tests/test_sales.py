"""Margin, items bought together, missed sales and past costs, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from builders import batch, day, make_tables
from stockroom.operators import sales, trends


def sold(store, n, txn_date, code="I1-a", returned=0, **more):
    return {"store_code": store, "txn_date": txn_date, "sale_qty": n, "rtn_qty": returned, **batch(code), **more}


def bought(store, n, txn_date, code="I1-a", **more):
    return {"store_code": store, "txn_date": txn_date, "pur_qty": n, **batch(code), **more}


def invoices(*baskets):
    return [sold("A", 1, day(1), f"{item}-a", invoice_no=f"{i:03}") for i, basket in enumerate(baskets) for item in basket]


def test_margin_takes_missing_prices_from_the_feed(spark):
    t = make_tables(spark, product_file=[{"barcode": "I1", "category": "Toys"}],
                    product_stock=[{**batch("I1-a"), "cpu": 2, "mrp": 9}, {**batch("I1-b"), "mrp": 9}],
                    sale=[sold("A", 3, day(2), cpu=1, mrp=5), sold("A", 1, day(3), mrp=5), sold("A", 0, day(4), returned=1, cpu=1),
                          sold("A", 4, day(5), "I1-b", mrp=5), sold("A", 7, day(5), "I2-a")])
    rows = {r.category: tuple(r)[3:] for r in sales.gross_margin(t).collect()}
    # Toys: 3 at 5 and 1, 1 at 5 and the feed's 2, one returned at the feed's 9 and 1; 4 have no cost.
    assert rows == {"Toys": (7, 15 + 5 - 9, 3 + 2 - 1, 7, 4), None: (7, None, None, None, 7)}


def test_pairs_on_the_longest_invoices_count(spark):
    everything = [f"I{n}" for n in range(40)]
    t = make_tables(spark, sale=invoices(everything, everything, ["I1", "I2"], ["I1", "I3"], ["I3", "I4"], ["I5"], ["I6"], ["I7"])
                    + [sold("A", 0, day(1), "I5-a", returned=1, invoice_no="004")])
    rows = {(r.item_a, r.item_b): tuple(r)[2:] for r in sales.bought_together(t).collect()}
    assert rows == {("I1", "I2"): (3, 4, 3, 2.0), ("I1", "I3"): (3, 4, 4, 1.5), ("I3", "I4"): (3, 4, 3, 2.0)}


def test_repeated_lines_and_batches_count_once(spark):
    rows = invoices(["I1", "I2"], ["I1", "I2"], ["I3"], ["I3"])
    t = make_tables(spark, sale=rows + rows + [sold("B", 2, day(9), "I1-b", invoice_no="000")])
    assert [tuple(r) for r in sales.bought_together(t, 2).collect()] == [("I1", "I2", 2, 2, 2, 2.0)]
    assert sales.bought_together(t, 3).isEmpty()


def test_missed_sales_follow_the_rate_in_stock(spark):
    t = make_tables(spark, purchase_rcv_details=[bought("A", 4, day(3)), bought("A", 9, day(11), "I1-b"), bought("B", 1, day(1))],
                    sale=[sold("A", 4, day(6)), sold("A", 3, day(12), "I1-b"), sold("A", 1, day(8), "I1-c")])
    rows = [tuple(r) for r in sales.stockout_losses(t, day(14), days=10, min_days=2).collect()]
    # Days 5 to 14: in stock on 5, 6 and 11 to 14; the unit sold on day 8 came from no stock.
    assert rows == [("A", "I1", 6, 4, Decimal(7), 7 / 6 * 4)]
    assert sales.stockout_losses(t, day(14), days=10, min_days=7).isEmpty()


def test_stock_is_valued_at_the_costs_of_its_time(spark):
    t = make_tables(spark, product_stock=[{**batch("I1-a"), "cpu": 10}],
                    purchase_rcv_details=[
                        bought("A", 2, dt.date(2024, 2, 5), cpu=3), bought("B", 1, dt.date(2024, 4, 2), cpu=4),
                        bought("B", 1, dt.date(2024, 4, 2), cpu=5), bought("B", 1, dt.date(2024, 4, 9), cpu=99, status=" rejected"),
                        bought("C", 1, dt.date(2024, 3, 1), "I2-a")],
                    inv_tracking_summary=[{"store_code": "A", "txn_date": dt.date(2024, 1, 9), "adj_qty": 1, **batch("I1-a")}])
    found = trends.past_price_valuation(t, dt.date(2024, 1, 1), dt.date(2024, 5, 1))
    rows = {(r.store_code, r.month_end.month): tuple(r)[2:] for r in found.collect()}
    assert rows == {("A", 1): (1, 10, 10), ("A", 2): (3, 30, 9), ("A", 3): (3, 30, 9), ("A", 4): (3, 30, 15), ("A", 5): (3, 30, 15),
                    ("B", 4): (2, 20, 10), ("B", 5): (2, 20, 10), **{("C", m): (1, None, None) for m in (3, 4, 5)}}
