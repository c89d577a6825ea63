"""A small hand-worked case (made-up rows): three stores, two items, three batches, January 2024, as of the 20th.

Every expected figure below was worked out by hand from the business rules.
"""

from decimal import Decimal

import pytest

from builders import batch, day, make_tables
from stockroom.operators import ageing, balances, ledger

AS_OF = day(20)
ALWAYS = ["H"]


def purchase(doc, d, store, b, q, status=None):
    return {"challan_no": doc, "txn_date": day(d), "store_code": store, **batch(b), "pur_qty": q, "status": status,
            "cpu": 1, "mrp": 1}


@pytest.fixture(scope="module")
def golden(spark):
    return make_tables(
        spark,
        store_master=[{"store_code": "A", "store_name": "Alpha"}, {"store_code": "B", "store_name": "Beta"},
                      {"store_code": "H", "store_name": "Hub"}],
        product_file=[
            {"barcode": "I1", "user_barcode": "U-100", "category": "Toys", "sub_category": "Plush", "item_name": "Bear"},
            {"barcode": "I2", "user_barcode": "U-200", "category": "Home", "sub_category": "Cups", "item_name": "Mug"},
        ],
        product_stock=[{**batch("I1-a"), "cpu": 2.5, "mrp": 4}, {**batch("I1-b"), "cpu": 3, "mrp": 5}],
        purchase_rcv_details=[
            purchase("P1", 1, "A", "I1-a", 10),
            purchase("P2", 2, "A", "I1-a", 99, " pending "),
            purchase("P3", 4, "A", "I1-b", 6, "approved"),
            purchase("P4", 10, "A", "I2-a", 9),
            purchase("P5", 12, "A", "I1-a", 8, ""),
            purchase("P6", 21, "A", "I1-a", 50),
        ],
        sale=[
            {"invoice_no": "S1", "txn_date": day(5), "store_code": "A", **batch("I1-a"), "sale_qty": 10, "rtn_qty": 0},
            {"invoice_no": "S2", "txn_date": day(8), "store_code": "A", **batch("I1-b"), "sale_qty": 2, "rtn_qty": 0},
            {"invoice_no": "S3", "txn_date": day(20), "store_code": "A", **batch("I1-a"), "sale_qty": 3, "rtn_qty": 1},
        ],
        store_delivery_details=[
            {"challan_no": "D1", "txn_date": day(8), "delivery_from": "A", "delivery_to": "B", **batch("I1-b"),
             "del_qty": 4, "status": "PENDING"},
            {"challan_no": "D2", "txn_date": day(15), "delivery_from": "A", "delivery_to": "H", **batch("I2-a"),
             "del_qty": 2},
            {"challan_no": "D3", "txn_date": day(15), "delivery_from": "A", "delivery_to": "B", **batch("I2-a"),
             "del_qty": 3},
            {"challan_no": "D4", "txn_date": day(16), "delivery_from": "A", "delivery_to": "B", **batch("I1-a"),
             "del_qty": 5, "status": "Rejected"},
        ],
        store_delivery_receive=[
            {"challan_no": "D1", "txn_date": day(10), "delivery_from": "A", "delivery_to": "B", **batch("I1-b"),
             "rcv_qty": 3, "status": "REJECTED"},
        ],
        store_dml=[{"challan_no": "X1", "txn_date": day(14), "store_code": "A", **batch("I1-a"), "dml_qty": 1}],
        purchase_return_details=[
            {"challan_no": "R1", "txn_date": day(17), "store_code": "A", **batch("I2-a"), "rtn_qty": 1}
        ],
        inv_tracking_summary=[
            {"challan_no": "C1", "txn_date": day(18), "store_code": "B", **batch("I1-b"), "adj_qty": -5},
            {"challan_no": "C2", "txn_date": None, "store_code": "A", **batch("I1-a"), "adj_qty": 7},
        ],
    )


def D(x):
    return None if x is None else Decimal(str(x))


def test_ledger_rows(golden):
    assert ledger.stock_ledger(golden).count() == 16


def test_pending(golden):
    rows = {(r.store_code, r.sal_barcode): r.pending_stock for r in balances.pending_stock(golden, AS_OF).collect()}
    assert rows == {("B", "I1-b"): D(1), ("B", "I2-a"): D(3), ("H", "I2-a"): D(2)}


def test_cycles(golden):
    cyc = {(r.store_code, r.sal_barcode, r.cycle_start.day, r.cycle_end.day)
           for r in ageing.stock_cycles(golden, AS_OF).collect()}
    assert cyc == {("A", "I1-a", 1, 5), ("A", "I1-a", 12, 20), ("A", "I1-b", 4, 8), ("A", "I2-a", 10, 20),
                   ("B", "I1-b", 10, 18)}
    islands = {(r.store_code, r.barcode, r.island_start.day, r.island_end.day)
               for r in ageing.stock_islands(golden, AS_OF).collect()}
    assert islands == {("A", "I1", 1, 8), ("A", "I1", 12, 20), ("A", "I2", 10, 20), ("B", "I1", 10, 18)}
