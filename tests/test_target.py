"""What a refresh target keeps beside the refreshed tables: grants, month-end balances, repaired months."""

import datetime as dt

import pytest
from builders import batch, make_tables
from pyspark.sql import functions as F

from stockroom.operators import balances
from stockroom.operators.access import GrantError
from stockroom.plans import drift, jobs, refresh, storage
from stockroom.schemas import FACTS, SOURCE_SPECS
from stockroom.sources.extract import jdbc_query

NOW = dt.datetime(2024, 6, 30, 6)
STORES = [{"store_code": c, "store_name": f"Shop {c}"} for c in "AB"]
ITEMS = [{"barcode": "I1", "item_name": "Thing", "category": "Toys"}]


def on(month, day=1):
    return dt.date(2024, month, day)


def bought(n, txn_date, store="A", **more):
    return {"challan_no": "c", "txn_date": txn_date, "store_code": store, "pur_qty": n, **batch("I1-a"), **more}


def source(spark, *purchases, **more):
    return make_tables(spark, store_master=STORES, product_file=ITEMS, purchase_rcv_details=purchases, **more)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_balances_follow_each_refresh(spark, scratch_dir):
    first = source(spark, bought(5, on(1)), bought(2, on(3, 9)), bought(7, on(5, 20)))
    refresh.refresh_all(spark, first, scratch_dir, on(5, 31), NOW, keep_balances=True)
    before = refresh.published(spark, scratch_dir).paths[refresh.BALANCES]
    # The row of May moves to another day and quantity, and June brings a batch that is new to store B.
    second = source(spark, bought(5, on(1)), bought(2, on(3, 9)), bought(1, on(5, 10)), bought(4, on(6, 2), "B"))
    refresh.refresh_all(spark, second, scratch_dir, on(6, 30), NOW)
    live = refresh.published(spark, scratch_dir)
    kept = live.tables(spark).month_end_balances
    assert [(r[0], r[3].month, int(r[4])) for r in rows(kept)] == [("A", 1, 5), ("A", 3, 7), ("A", 5, 8), ("B", 6, 4)]
    assert set(before[:2]) <= set(live.paths[refresh.BALANCES])
    for day in (on(1), on(2, 29), on(3, 8), on(3, 9), on(5, 31), on(6, 30)):
        found = refresh.stock_on(spark, scratch_dir, day)
        assert rows(found) == rows(balances.stock_qty(second, day)), day
        movements = {f.split("txn_month=")[1][:7] for f in found.inputFiles() if "/purchase_rcv_details/" in f}
        assert movements <= {f"{day:%Y-%m}"}


def test_stock_without_kept_balances_is_refused(spark, scratch_dir):
    refresh.refresh_all(spark, source(spark, bought(5, on(1))), scratch_dir, on(5, 31), NOW)
    with pytest.raises(ValueError, match="keep_balances"):
        refresh.stock_on(spark, scratch_dir, on(2))


def test_grants_are_stored_and_scope_reports(spark, scratch_dir):
    t = source(spark, bought(5, on(1)), bought(3, on(1), "B"), user_store_access=[{"user_id": "u", "store_code": "A"}])
    refresh.refresh_all(spark, t, scratch_dir, on(5, 31), NOW)
    refresh.save_tables(spark, scratch_dir, {g: t[g] for g in ("user_store_access", "user_category_access")}, NOW)

    def seen():
        return [r["store_name"] for r in jobs.store_report(spark, scratch_dir, as_of=on(6), user_id="u").collect()]

    def change(**lists):
        frames = {k: spark.createDataFrame([("u", v)], f"user_id string, {k} array<string>") for k, v in lists.items()}
        refresh.save_grants(spark, scratch_dir, NOW, **frames)

    assert seen() == ["Shop A"]
    change(stores=["B"])
    assert seen() == ["Shop B"]
    with pytest.raises(GrantError):
        change(stores=["A"], categories=["No such category"])
    assert seen() == ["Shop B"]
    refresh.refresh_all(spark, t, scratch_dir, on(6, 30), NOW)
    assert seen() == ["Shop B"]


def test_function_sources_get_each_cutoff(spark, scratch_dir):
    t, asked = source(spark, bought(5, on(1)), bought(3, on(5, 20))), {}

    def answer(table, cutoff):
        asked[table] = cutoff
        return refresh.extract(t, table, cutoff)

    refresh.refresh_all(spark, answer, scratch_dir, on(5, 31), NOW)
    assert {asked[f] for f in FACTS} == {dt.date(2000, 1, 1)}
    result = refresh.refresh_all(spark, answer, scratch_dir, on(6, 30), NOW)
    assert {asked[f] for f in FACTS} == {on(5)} and asked["product_file"] is None
    assert result.staged["purchase_rcv_details"] == 1
    assert refresh.read_published(spark, scratch_dir).purchase_rcv_details.count() == 2


def test_database_queries_filter_and_collapse_at_the_source():
    assert jdbc_query(SOURCE_SPECS["sale"], on(5)).endswith("FROM SALE WHERE INVOICE_DT >= '2024-05-01'")
    assert jdbc_query(SOURCE_SPECS["product_stock"]) == (
        "SELECT SAL_BARCODE, MAX(BARCODE) AS BARCODE, MAX(SAL_CPU) AS SAL_CPU, MAX(SAL_PRICE) AS SAL_PRICE "
        "FROM PRODUCT_STOCK GROUP BY SAL_BARCODE")


def test_committed_runs_are_remembered(spark, scratch_dir):
    t = source(spark, bought(5, on(1)))
    for run_id in ("a", "b", "c"):
        refresh.refresh_all(spark, t, scratch_dir, on(5, 31), NOW, run_id=run_id)
    assert [refresh.refresh_all(spark, t, scratch_dir, on(5, 31), NOW, run_id=r).skipped for r in ("a", "c", "d")] == [
        True, True, False]


def test_unused_folders_spare_what_kept_commits_read(spark, scratch_dir):
    for month in (3, 4, 5, 6):
        t = source(spark, *[bought(m, on(m)) for m in range(1, month + 1)])
        refresh.refresh_all(spark, t, scratch_dir, on(month, 28), NOW, run_id=f"r{month}")
    # A run that was killed leaves its folder behind.
    left = storage.join(scratch_dir, "runs", "killed", "attempt-1", "staging", "sale")
    t.sale.write.parquet(left)
    unused = refresh.unused_folders(spark, scratch_dir, keep=2)
    assert any(left.split("/attempt-1")[0] in path for path in unused)
    used = [storage.qualified(spark, p) for seq in (3, 4)
            for ps in refresh._read_commit(spark, scratch_dir, seq).paths.values() for p in ps]
    assert not [(u, p) for u in unused for p in used if p == u or p.startswith(u + "/")]
    # January was written by the first run and is still read; that run's masters are not.
    assert any("/r3/" in p for p in used) and any("/r3/" in u and u.endswith("store_master") for u in unused)


def test_drifted_months_are_reloaded_together(spark, scratch_dir):
    old = source(spark, bought(1, on(1)), bought(1, on(1)), bought(2, on(2)), bought(3, on(3), status="x"), bought(4, on(4)))
    refresh.refresh_all(spark, old, scratch_dir, on(6, 30), NOW, keep_balances=True)
    before = refresh.published(spark, scratch_dir)
    # Since then one of two equal rows went, a NULL moved between columns, April emptied and May is new.
    new = source(spark, bought(1, on(1)), bought(2, on(2)), bought(3, on(3), cpu=1), bought(5, on(5)))
    found = drift.reload_drifted_months(spark, new, scratch_dir, NOW)
    assert [(r[1].month, *r[2:]) for r in rows(found)] == [(1, 0, 1, 1), (3, 1, 1, 1), (4, 0, 1, 0), (5, 1, 0, 1)]
    live = refresh.published(spark, scratch_dir)
    assert live.seq == before.seq + 1
    february = [p for p in before.paths["purchase_rcv_details"] if "2024-02" in p]
    assert february and set(february) <= set(live.paths["purchase_rcv_details"])
    assert live.tables(spark).purchase_rcv_details.exceptAll(new.purchase_rcv_details).isEmpty()
    assert rows(refresh.stock_on(spark, scratch_dir, on(6))) == rows(balances.stock_qty(new, on(6)))
    assert drift.reload_drifted_months(spark, new, scratch_dir, NOW).isEmpty()
    assert refresh.published(spark, scratch_dir).seq == live.seq
