"""Faults that jobs must survive or report: late files, failed publications, wrong inputs."""

import datetime as dt
import os
import time

import pytest
from builders import batch, data_dir, day, make_tables
from pyspark.sql import functions as F

from stockroom.operators import transfers
from stockroom.plans import refresh
from stockroom.schemas import TABLE_SCHEMAS
from stockroom.sources.extract import conform
from stockroom.sources.tables import Tables
from stockroom.streaming.ledger_stream import daily_sales_stream

STORES = [{"store_code": "S1", "store_name": "One"}, {"store_code": "S2", "store_name": "Two"}]
ITEMS = [{"barcode": "I1", "item_name": "Thing"}]


def purchase(store, n, on):
    return {**batch("I1-a"), "store_code": store, "txn_date": on, "pur_qty": n, "challan_no": "c"}


def test_stream_counts_files_older_than_the_newest(spark, tmp_path):
    sales = [{**batch("I1-a"), "store_code": "S1", "txn_date": day(n), "sale_qty": n, "rtn_qty": 0, "invoice_no": "i"} for n in (3, 4)]
    for n, age in enumerate((0, 10)):
        make_tables(spark, sale=[sales[n]]).sale.coalesce(1).write.mode("append").parquet(str(tmp_path / "sale"))
        stamp = time.time() - age * 86_400
        newest = max((p for p in (tmp_path / "sale").glob("*.parquet")), key=os.path.getmtime)
        os.utime(newest, (stamp, stamp))
        result = daily_sales_stream(spark, str(tmp_path / "sale"), str(tmp_path / "sink"), str(tmp_path / "state"))
    assert result.agg(F.sum("lines")).first()[0] == 2


def test_error_after_the_commit_keeps_published_data(spark, scratch_dir, monkeypatch):
    write = refresh._write_commit

    def commit_then_fail(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(refresh, "_write_commit", commit_then_fail)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_all(spark, Tables.from_dir(spark, data_dir("sf0.001")), scratch_dir, dt.date(2026, 12, 31),
                            dt.datetime(2026, 12, 31, 6), run_id="r1")
    assert refresh.table_counts(spark, scratch_dir).filter("row_count > 0").count() == 10


def test_extra_decimals_fail(spark):
    columns = [f.name for f in TABLE_SCHEMAS["product_stock"].fields]
    raw = lambda cost: spark.createDataFrame([("I1", "I1-a", cost, "2.5")], columns).selectExpr(
        "barcode", "sal_barcode", "cast(cpu as decimal(20,8)) cpu", "cast(mrp as decimal(20,8)) mrp")
    assert str(conform(raw("1.2345"), "product_stock").first()["cpu"]) == "1.2345"
    with pytest.raises(Exception, match="cannot hold 1.234567"):
        conform(raw("1.234567"), "product_stock").collect()


def test_lead_time_of_a_document_with_two_destinations(spark):
    line = {**batch("I1-a"), "challan_no": "d1", "delivery_from": "W"}
    t = make_tables(spark, store_delivery_details=[{**line, "delivery_to": s, "txn_date": day(1), "del_qty": 1} for s in ("S1", "S2")],
                    store_delivery_receive=[{**line, "delivery_to": "S1", "txn_date": day(4), "rcv_qty": 1}])
    found = {r["delivery_to"]: (r["received"], r["max_lead_days"]) for r in transfers.transfer_lead_time(t).collect()}
    assert found == {"S1": (1, 3), "S2": (0, None)}
