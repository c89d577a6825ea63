"""Laws that hold between queries, checked on the sample tables."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from stockroom.operators import ageing, balances
from stockroom.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)
ALWAYS = ["700000001"]


@pytest.fixture(scope="module")
def t(spark):
    return Tables.from_dir(spark, data_dir("sf0.001"))


def keyed(df, *value_cols):
    return {tuple(r[:3]): tuple(r[c] for c in value_cols) for r in df.collect()}


def test_on_hand_equals_stock_qty_and_opening_is_previous_day(t):
    oo = keyed(balances.opening_onhand(t, AS_OF), "opening_qty", "onhand_qty")
    sq = keyed(balances.stock_qty(t, AS_OF), "stock_qty")
    assert {k: v[1] for k, v in oo.items()} == {k: v[0] for k, v in sq.items()}
    before = keyed(balances.opening_onhand(t, AS_OF - dt.timedelta(days=1)), "onhand_qty")
    for k, (opening, _) in oo.items():
        assert opening == (before[k][0] if k in before else Decimal(0))


def test_pending_is_never_negative(t):
    assert balances.pending_stock(t, AS_OF).filter(F.col("pending_stock") < 0).count() == 0


def test_item_age_between_largest_and_sum_of_batch_ages(t):
    per_item = defaultdict(list)
    for r in ageing.batch_stock_age(t, AS_OF).collect():
        per_item[(r.store_code, r.barcode)].append(r.stock_age_days)
    items = {(r.store_code, r.barcode): r.stock_age_days for r in ageing.item_stock_age(t, AS_OF).collect()}
    assert set(items) == set(per_item)
    for k, ages in per_item.items():
        assert max(ages) <= items[k] <= sum(ages)
