"""The refresh job: windows, failure isolation, idempotent replays and marks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import data_dir
from stockroom.plans import refresh, storage
from stockroom.schemas import FACTS, MARK_NAMES
from stockroom.sources.tables import Tables

RUN1 = dt.date(2026, 11, 30)
RUN2 = dt.date(2026, 12, 31)


def now(d):
    return dt.datetime.combine(d, dt.time(6))


def multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source(spark):
    return Tables.from_dir(spark, data_dir("sf0.001"))


def test_first_run_then_window_changes(spark, source, scratch_dir):
    r1 = refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1))
    marks = {r.table_name: r for r in r1.marks.collect()}
    assert set(marks) == set(MARK_NAMES.values())
    assert all(m.last_synced_date == RUN1 for m in marks.values())

    # Inside the window (on or after 2026-10-31) the source deletes and edits rows; before it, an edit
    # that the refresh must never pick up.
    sale = source.sale
    d = F.col("txn_date")
    edited = (
        sale.filter(~((d >= F.lit("2026-11-10").cast("date")) & (d < F.lit("2026-11-20").cast("date"))))
        .withColumn("sale_qty", F.when(d >= F.lit("2026-11-20").cast("date"), F.col("sale_qty") + 1)
                    .when(d == F.lit("2026-10-01").cast("date"), F.col("sale_qty") + 100)
                    .otherwise(F.col("sale_qty")))
    )
    r2 = refresh.refresh_all(spark, source.with_frames(sale=edited), scratch_dir, RUN2, now(RUN2))
    cutoff = dt.date(2026, 10, 31)
    pub = refresh.read_published(spark, scratch_dir)
    floor = F.lit("2000-01-01").cast("date")
    expect = edited.filter(d >= F.lit(cutoff)).unionByName(
        sale.filter((d < F.lit(cutoff)) & (d >= floor)))
    assert multiset(pub.sale) == multiset(expect)
    sale_mark = [r for r in r2.marks.collect() if r.table_name == "Sale"][0]
    assert sale_mark.rows_synced == edited.filter(d >= F.lit(cutoff)).count()
    assert sale_mark.last_synced_date == RUN2


def test_matches_full_reload_when_changes_are_in_window(spark, source, scratch_dir):
    refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1))
    refresh.refresh_all(spark, source, scratch_dir, RUN2, now(RUN2))
    pub = refresh.read_published(spark, scratch_dir)
    floor = F.lit("2000-01-01").cast("date")
    for fact in FACTS:
        assert multiset(pub[fact]) == multiset(source[fact].filter(F.col("txn_date") >= floor)), fact
    assert pub.store_master.count() == source.store_master.count()


def test_failure_publishes_nothing(spark, source, scratch_dir):
    first = refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1))
    before = refresh.published(spark, scratch_dir)
    # A source row with a NULL quantity would violate the target's NOT NULL column.
    late = F.col("txn_date") >= F.lit("2026-11-15").cast("date")
    broken = source.sale.withColumn("sale_qty", F.when(late, F.lit(None)).otherwise(F.col("sale_qty")))
    with pytest.raises(refresh.RefreshError):
        refresh.refresh_all(spark, source.with_frames(sale=broken), scratch_dir, RUN2, now(RUN2))
    after = refresh.published(spark, scratch_dir)
    assert after.seq == before.seq and after.paths == before.paths
    assert multiset(after.sync_log(spark)) == multiset(first.marks)
    # The failed attempt left nothing behind (the committed attempt keeps its data only).
    for run in storage.list_dirs(spark, storage.join(scratch_dir, "runs")):
        for attempt in storage.list_dirs(spark, run):
            assert not storage.exists(spark, storage.join(attempt, "staging"))


def test_repeated_master_key_fails(spark, source, scratch_dir):
    dup = source.store_master.unionByName(source.store_master.limit(1))
    with pytest.raises(refresh.RefreshError):
        refresh.refresh_all(spark, source.with_frames(store_master=dup), scratch_dir, RUN1, now(RUN1))
    assert refresh.published(spark, scratch_dir) is None


def test_replayed_run_id_is_skipped(spark, source, scratch_dir):
    a = refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1), run_id="r1")
    b = refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1), run_id="r1")
    assert not a.skipped and b.skipped
    assert multiset(a.marks) == multiset(b.marks)
    assert refresh.published(spark, scratch_dir).seq == 1


def test_empty_extract_empties_window(spark, source, scratch_dir):
    refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1))
    d = F.col("txn_date")
    cut = F.lit("2026-10-31").cast("date")
    src = source.with_frames(store_dml=source.store_dml.filter(d < cut))
    r = refresh.refresh_all(spark, src, scratch_dir, RUN2, now(RUN2))
    pub = refresh.read_published(spark, scratch_dir)
    assert pub.store_dml.filter(d >= cut).count() == 0
    mark = [m for m in r.marks.collect() if m.table_name == "StoreDml"][0]
    assert mark.rows_synced == 0 and mark.last_synced_date == RUN2


def test_overlap_is_validated(spark, source, scratch_dir):
    with pytest.raises(ValueError):
        refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1), overlap_days=0)
    with pytest.raises(ValueError):
        refresh.refresh_cutoffs(None, spark, 366)


def test_cutoffs(spark):
    log = spark.createDataFrame([("Sale", dt.date(2024, 1, 20), None, 5), ("Other", dt.date(2024, 1, 1), None, 1)],
                                refresh.SYNC_LOG_SCHEMA)
    got = {r.table: r.cutoff for r in refresh.refresh_cutoffs(log, spark, 30).collect()}
    assert got["sale"] == dt.date(2023, 12, 21)
    assert got["store_dml"] == dt.date(2000, 1, 1)


def test_replace_window_keeps_null_dated_rows(spark, source):
    d = F.col("txn_date")
    full = source.inv_tracking_summary
    stale = full.filter((d < F.lit("2026-09-01").cast("date")) | d.isNull())
    staged = full.filter(d >= F.lit("2026-06-01").cast("date"))
    assert multiset(refresh.replace_window(stale, staged, dt.date(2026, 6, 1))) == multiset(full)


def test_reading_through_a_date_skips_later_months(spark, source, scratch_dir):
    refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1))
    through = dt.date(2025, 3, 15)
    pruned = refresh.read_published(spark, scratch_dir, through=through)
    full = refresh.read_published(spark, scratch_dir)
    d = F.col("txn_date")
    limit = F.lit(through)
    for fact in FACTS:
        assert multiset(pruned[fact].filter(d <= limit)) == multiset(full[fact].filter(d <= limit)), fact
        assert pruned[fact].filter(d >= F.lit(dt.date(2025, 4, 1))).count() == 0
    from stockroom.operators import balances

    assert multiset(balances.stock_qty(pruned, through)) == multiset(balances.stock_qty(full, through))


def test_incomplete_commit_record_is_ignored(spark, source, scratch_dir):
    refresh.refresh_all(spark, source, scratch_dir, RUN1, now(RUN1))
    # A commit record still being written: its folder exists but holds no finished output yet.
    spark.createDataFrame([("x", "y")], "a string, b string").write.json(
        storage.join(scratch_dir, "_commits", "seq=2", "_temporary"))
    assert refresh.published(spark, scratch_dir).seq == 1
    refresh.refresh_all(spark, source, scratch_dir, RUN2, now(RUN2))
    assert refresh.published(spark, scratch_dir).seq == 3
