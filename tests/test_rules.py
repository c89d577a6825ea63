"""One small case per business rule. All rows are made up for the tests."""

from decimal import Decimal

import pytest

from builders import batch, day, make_tables
from stockroom.functions.columns import like_pattern
from stockroom.operators import access, ageing, balances
from stockroom.sources.extract import collapse_prices

D = Decimal
STORES = [{"store_code": "A", "store_name": "Alpha"}, {"store_code": "B", "store_name": "Beta"},
          {"store_code": "C", "store_name": "Gamma"}]
ITEMS = [{"barcode": "I1", "user_barcode": "U1", "category": "Toys"},
         {"barcode": "I2", "user_barcode": "U2", "category": "Home"}]


def purchase(d, store, b, q, doc="P"):
    return {"challan_no": doc, "txn_date": day(d), "store_code": store, **batch(b), "pur_qty": q}


def sale(d, store, b, sold, returned=0):
    return {"invoice_no": "S", "txn_date": day(d), "store_code": store, **batch(b), "sale_qty": sold,
            "rtn_qty": returned}


def send(doc, d, src, dst, b, q, status=None):
    return {"challan_no": doc, "txn_date": day(d), "delivery_from": src, "delivery_to": dst, **batch(b),
            "del_qty": q, "status": status}


def receive(doc, d, src, dst, b, q):
    return {"challan_no": doc, "txn_date": day(d), "delivery_from": src, "delivery_to": dst, **batch(b), "rcv_qty": q}


def test_empty_store_list_matches_nothing(spark):
    t = make_tables(spark, purchase_rcv_details=[purchase(1, "A", "I1-a", 5)])
    assert balances.stock_qty(t, day(20), stores=[]).count() == 0
    assert balances.stock_qty(t, day(20), stores=None).count() == 1


def test_receipts_offset_every_destination_of_a_document(spark):
    t = make_tables(
        spark,
        store_delivery_details=[send("D1", 1, "A", "B", "I1-a", 5), send("D1", 1, "A", "C", "I1-a", 5)],
        store_delivery_receive=[receive("D1", 2, "A", "B", "I1-a", 5)],
    )
    got = {r.store_code: r.pending_stock for r in balances.pending_stock(t, day(20)).collect()}
    assert got == {"B": D(0), "C": D(0)}
    only_c = {r.store_code: r.pending_stock for r in balances.pending_stock(t, day(20), stores=["C"]).collect()}
    assert only_c == {"C": D(5)}


def test_shortfall_floored_per_document(spark):
    t = make_tables(
        spark,
        store_delivery_details=[send("D1", 1, "A", "B", "I1-a", 5), send("D2", 1, "A", "B", "I1-a", 5)],
        store_delivery_receive=[receive("D1", 2, "A", "B", "I1-a", 8)],
    )
    assert [r.pending_stock for r in balances.pending_stock(t, day(20)).collect()] == [D(5)]


def test_recovering_from_negative_starts_only_above_zero(spark):
    t = make_tables(spark, sale=[sale(1, "A", "I1-a", 3)],
                    purchase_rcv_details=[purchase(2, "A", "I1-a", 3), purchase(4, "A", "I1-a", 1)])
    cyc = [(r.cycle_start.day, r.cycle_end.day) for r in ageing.stock_cycles(t, day(20)).collect()]
    assert cyc == [(4, 20)]


def test_item_age_merges_touching_batch_cycles(spark):
    t = make_tables(
        spark,
        purchase_rcv_details=[purchase(1, "A", "I1-a", 1), purchase(4, "A", "I1-b", 1), purchase(8, "A", "I1-c", 1)],
        sale=[sale(3, "A", "I1-a", 1), sale(6, "A", "I1-b", 1), sale(9, "A", "I1-c", 1)],
    )
    islands = sorted((r.island_start.day, r.island_end.day) for r in ageing.stock_islands(t, day(20)).collect())
    assert islands == [(1, 6), (8, 9)]
    assert [r.stock_age_days for r in ageing.item_stock_age(t, day(20)).collect()] == [8]


def test_negative_batch_does_not_cut_another(spark):
    t = make_tables(spark, purchase_rcv_details=[purchase(1, "A", "I1-a", 5)], sale=[sale(2, "A", "I1-b", 4)])
    assert [r.stock_age_days for r in ageing.item_stock_age(t, day(10)).collect()] == [10]


def test_search_pattern_escapes():
    assert like_pattern("u-1_0") == "%u-1_0%"
    assert like_pattern("50\\%") == "%50\\%%"
    assert like_pattern("a\\b") == "%ab%"
    assert like_pattern("a\\") == "%a%"


def test_category_access_fails_open(spark):
    grants = [{"user_id": "u1", "category": "Retired"}]
    t = make_tables(spark, store_master=STORES, product_file=ITEMS, user_category_access=grants,
                    purchase_rcv_details=[purchase(1, "A", "I1-a", 2)])
    assert access.visible_products(t, "u1").count() == 2
    assert access.visible_products(t, "u1", strict=True).count() == 0
    rows = access.allowed_categories(t).collect()
    assert rows[0].categories is None


def test_prices_collapse_independently(spark):
    t = make_tables(spark, product_stock=[{**batch("I1-a"), "cpu": 2, "mrp": 9}, {**batch("I1-a"), "cpu": 3, "mrp": 5}])
    row = collapse_prices(t.product_stock).collect()[0]
    assert (row.cpu, row.mrp) == (D(3), D(9))


def test_grant_changes_are_validated_as_a_whole(spark):
    t = make_tables(spark, store_master=STORES, user_store_access=[{"user_id": "u1", "store_code": "A"}])
    changes = spark.createDataFrame([("u1", ["B", "B"]), ("u2", ["Z"])], "user_id string, stores array<string>")
    with pytest.raises(access.GrantError):
        access.set_store_grants(t, changes)
    ok = spark.createDataFrame([("u1", ["B", "B", "C"]), ("u2", [])], "user_id string, stores array<string>")
    assert sorted(tuple(r) for r in access.set_store_grants(t, ok).collect()) == [("u1", "B"), ("u1", "C")]


def test_effective_stores(spark):
    t = make_tables(spark, store_master=STORES, user_store_access=[{"user_id": "u1", "store_code": "B"},
                                                                   {"user_id": "u1", "store_code": "A"}])
    req = spark.createDataFrame([("u1", 1, ["C", "B", "A", "B"]), ("u1", 2, None), ("u2", 1, ["C"])],
                                "user_id string, request_id int, stores array<string>")
    got = {(r.user_id, r.request_id): r.stores for r in access.effective_stores(t, req).collect()}
    assert got == {("u1", 1): ["A", "B", "B"], ("u1", 2): ["A", "B"], ("u2", 1): ["C"]}


def test_admin_functions_check_the_caller(spark):
    t = make_tables(spark, store_master=STORES, admin_users=[{"user_id": "boss"}])
    assert access.all_stores(t, caller="boss").count() == 3
    with pytest.raises(PermissionError):
        access.all_stores(t, caller="someone")


def test_duplicate_keys_with_a_case_insensitive_collation(spark):
    from pyspark.sql import functions as F

    from stockroom.operators.quality import duplicate_keys

    df = spark.createDataFrame([("ab",), ("AB ",), ("cd",), (None,), (None,)], "code string")
    assert duplicate_keys(df, "code", "x").count() == 0
    hits = duplicate_keys(df, "code", "x", collation="UTF8_LCASE_RTRIM").select(F.col("n")).collect()
    assert [r.n for r in hits] == [2]


def test_user_administration(spark):
    users = [{"user_id": "u1", "email": "b@example.test"}, {"user_id": "u2", "email": None},
             {"user_id": "u3", "email": "a@example.test"}]
    t = make_tables(spark, users=users, admin_users=[{"user_id": "u3"}, {"user_id": "gone"}],
                    user_store_access=[{"user_id": "u1", "store_code": "A"}, {"user_id": "gone", "store_code": "B"}])
    assert [r.user_id for r in access.list_users(t).collect()] == ["u3", "u1", "u2"]
    flags = {r.user_id: r.is_admin for r in access.is_admin(t, t.users).collect()}
    assert flags == {"u1": False, "u2": False, "u3": True}
    assert [r.user_id for r in access.prune_grants(t.user_store_access, t.users).collect()] == ["u1"]
    assert [r.user_id for r in access.prune_grants(t.admin_users, t.users).collect()] == ["u3"]


def test_integrity_check_names_the_first_failing_table(spark):
    from stockroom.operators.quality import IntegrityError, require_unique

    ok = spark.createDataFrame([("a",), ("b",)], "k string")
    dup1 = spark.createDataFrame([("x",), ("x",)], "k string")
    dup2 = spark.createDataFrame([("y",), ("y",), (None,), (None,)], "k string")
    require_unique([("one", ok, "k")])
    with pytest.raises(IntegrityError, match="two has repeated k 'y'"):
        require_unique([("one", ok, "k"), ("two", dup2, "k"), ("three", dup1, "k")])
