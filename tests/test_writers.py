"""Refresh targets with several writers, kept totals and ages, users that leave, and date slices."""

import datetime as dt
import random

import pytest
from builders import batch, make_tables
from stockroom.operators.access import GrantError
from stockroom.plans import drift, refresh
from stockroom.sources.extract import DateSlice, jdbc_day_counts, plan_slices
from stockroom.schemas import SOURCE_SPECS

NOW = dt.datetime(2024, 6, 30, 6)
STORES = [{"store_code": c, "store_name": f"Shop {c}"} for c in "AB"]
ITEMS = [{"barcode": "I1", "item_name": "Thing"}, {"barcode": "I2", "item_name": "Other"}]
PRICES = [{**batch("I1-a"), "cpu": 2, "mrp": 3}]


def on(month, day=1):
    return dt.date(2024, month, day)


def bought(n, txn_date, store="A", code="I1-a"):
    return {"challan_no": "c", "txn_date": txn_date, "store_code": store, "pur_qty": n, **batch(code)}


def sold(n, txn_date, store="A", code="I1-a"):
    return {"invoice_no": "i", "txn_date": txn_date, "store_code": store, "sale_qty": n, "rtn_qty": 0, **batch(code)}


def source(spark, purchases, sales=(), **more):
    return make_tables(spark, store_master=STORES, product_file=ITEMS, product_stock=PRICES, purchase_rcv_details=purchases, sale=sales, **more)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_refresh_writes_new_rows_once(spark, scratch_dir):
    """The cutoff's month keeps earlier rows in a folder of their own; the extract is published as it was staged."""
    t = source(spark, [bought(1, on(1, 5)), bought(2, on(1, 20)), bought(3, on(2, 3))])
    for day in (on(2, 9), on(2, 10)):  # the second one reads its source from 11 January on
        refresh.refresh_all(spark, t, scratch_dir, day, NOW, overlap_days=29)
    paths = refresh.published(spark, scratch_dir).paths["purchase_rcv_details"]
    found = [(p[-10:], [r.txn_date for r in spark.read.parquet(p).collect()]) for p in paths]
    assert sorted(found) == [("2024-01-01", [on(1, 5)]), ("2024-01-01", [on(1, 20)]), ("2024-02-01", [on(2, 3)])]


def test_writers_keep_each_others_changes(spark, scratch_dir):
    """While one refresh runs, grants are saved and a refresh that began later is published."""
    t = source(spark, [bought(1, on(1))], user_store_access=[{"user_id": "u", "store_code": "A"}])
    refresh.refresh_all(spark, t, scratch_dir, on(2), NOW)
    refresh.save_tables(spark, scratch_dir, {g: t[g] for g in ("user_store_access", "user_category_access")}, NOW)
    newer = source(spark, [bought(1, on(1)), bought(2, on(2)), bought(3, on(3))])
    older = source(spark, [bought(1, on(1)), bought(2, on(2))])
    to_b = spark.createDataFrame([("u", ["B"])], "user_id string, stores array<string>")

    def once(write):
        left = [write]
        return lambda table: table == "sale" and left and left.pop()()

    refresh.refresh_all(spark, newer, scratch_dir, on(3), NOW, on_staged=once(lambda: refresh.save_grants(spark, scratch_dir, NOW, stores=to_b)))
    published = refresh.read_published(spark, scratch_dir)
    assert rows(published.user_store_access) == [("u", "B")] and published.purchase_rcv_details.count() == 3
    late = once(lambda: refresh.refresh_all(spark, newer, scratch_dir, on(4), NOW))
    result = refresh.refresh_all(spark, older, scratch_dir, on(3), NOW, run_id="older", on_staged=late)
    assert result.skipped and refresh.is_committed(spark, scratch_dir, "older")
    assert refresh.read_published(spark, scratch_dir).purchase_rcv_details.count() == 3


def test_reloading_leaves_rows_that_no_refresh_reads(spark, scratch_dir):
    old, undated = bought(9, dt.date(1999, 5, 1)), {**batch("I1-a"), "store_code": "A", "adj_qty": 4}
    refresh.save_tables(spark, scratch_dir, {n: d for n, d in (
        (n, source(spark, [old, bought(1, on(3))], inv_tracking_summary=[undated, {**undated, "txn_date": on(3)}])[n])
        for n in refresh.FACTS)}, NOW)
    new = source(spark, [bought(1, on(3)), bought(2, on(3))], inv_tracking_summary=[{**undated, "txn_date": on(3), "adj_qty": 5}])
    found = drift.reload_drifted_months(spark, new, scratch_dir, NOW)
    assert rows(found) == [("inv_tracking_summary", on(3), 1, 1, 1), ("purchase_rcv_details", on(3), 1, 0, 2)]
    t = refresh.read_published(spark, scratch_dir)
    assert sorted(int(r[0]) for r in t.purchase_rcv_details.select("pur_qty").collect()) == [1, 2, 9]
    assert sorted(int(r[0]) for r in t.inv_tracking_summary.select("adj_qty").collect()) == [4, 5]


def test_grants_leave_with_their_users(spark, scratch_dir):
    users = lambda *names: spark.createDataFrame([(n, None) for n in names], "user_id string, email string")
    grants = lambda *names: spark.createDataFrame([(n, "A") for n in names], "user_id string, store_code string")
    refresh.save_tables(spark, scratch_dir, {"users": users("u", "v"), "user_store_access": grants("u", "v"), "admin_users": users("v").select("user_id")}, NOW)
    with pytest.raises(GrantError, match="stranger"):
        refresh.save_tables(spark, scratch_dir, {"user_store_access": grants("stranger")}, NOW)
    before = refresh.published(spark, scratch_dir).seq
    refresh.save_tables(spark, scratch_dir, {"users": users("u")}, NOW)
    t = refresh.read_published(spark, scratch_dir)
    assert rows(t.user_store_access) == [("u", "A")] and t.admin_users.isEmpty()
    assert refresh.published(spark, scratch_dir).seq == before + 1


@pytest.mark.parametrize("seed", range(20))
def test_slices_cover_each_date_once(seed):
    rng, cutoff, one = random.Random(seed), on(1), dt.timedelta(days=1)
    days = {cutoff + dt.timedelta(days=rng.randint(-5, 60)): rng.choice([1, 2, 3, 90]) for _ in range(rng.randint(0, 25))}
    plan, limit = plan_slices(days.items(), cutoff, 4), -(-sum(n for d, n in days.items() if d >= cutoff) // 4)
    assert plan[0].first == cutoff and plan[-1].last is None
    assert all(a.last + one == b.first for a, b in zip(plan, plan[1:]))
    for s in plan:
        assert s.rows == sum(n for d, n in days.items() if s.first <= d and (s.last is None or d <= s.last))
        assert s.rows <= limit or s.first == s.last


def test_slices_become_database_conditions():
    assert DateSlice(on(1), on(1, 31), 5).predicate("D") == "D >= '2024-01-01' AND D < '2024-02-01'"
    assert DateSlice(on(2), None, 5).predicate("D") == "D >= '2024-02-01'"
    assert jdbc_day_counts(SOURCE_SPECS["sale"], on(5)) == (
        "SELECT CAST(INVOICE_DT AS DATE) AS day, COUNT(*) AS row_count FROM SALE WHERE INVOICE_DT >= '2024-05-01' GROUP BY CAST(INVOICE_DT AS DATE)")
