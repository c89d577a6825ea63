"""Physical plans: filters reach the scans, no Python evaluation, no products, no global windows."""

import datetime as dt

from builders import data_dir
from stockroom.operators import ageing, balances, history
from stockroom.plans import jobs
from stockroom.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_pruning_reach_the_scan(spark):
    text = plan(jobs.stock_qty(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 7
    for line in scans:
        assert "LessThanOrEqual(txn_date" in line
        assert "cpu" not in line.split("ReadSchema")[1] and "mrp" not in line.split("ReadSchema")[1]


def test_report_plans_are_clean(spark):
    folder = data_dir("sf0.001")
    for name in ("item_report", "batch_report", "store_report"):
        text = plan(getattr(jobs, name)(spark, folder))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, bad
        single = [i for i, line in enumerate(text.splitlines()) if "SinglePartition" in line]
        if name == "store_report":
            # Only the finished result (one row per store name) is gathered, right under the final sort.
            assert len(single) == 1 and single[0] <= 2
        else:
            assert not single
        # Each fact is scanned once: the report core has no second branch over the ledger.
        assert text.count("FileScan parquet") <= 7 + 2 + 3 + 3


def test_item_partitioned_core_needs_no_further_shuffle(spark):
    text = plan(jobs.batch_report(spark, data_dir("sf0.001")))
    lines = text.splitlines()
    repart = [i for i, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    assert len(repart) == 1
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert windows and all(i < repart[0] for i in windows)
    between = lines[min(windows):repart[0]]
    assert not any("Exchange" in line for line in between)


def _scans_per_table(text: str) -> dict:
    import re
    from collections import Counter

    return Counter(re.search(r"/([a-z_]+)\.parquet", line).group(1)
                   for line in text.splitlines() if "FileScan parquet" in line)


def test_each_fact_is_read_once(spark):
    folder = data_dir("sf0.001")
    single_use = ("purchase_rcv_details", "sale", "inv_tracking_summary", "store_dml", "purchase_return_details")
    for name in ("item_report", "month_end_positions"):
        scans = _scans_per_table(plan(getattr(jobs, name)(spark, folder)))
        for fact in single_use:
            assert scans[fact] == 1, (name, fact, scans[fact])
        # Transfers feed both the ledger and the in-transit match in reports.
        assert scans["store_delivery_details"] <= 2 and scans["store_delivery_receive"] <= 2


def test_dates_of_a_history_are_multiplied_after_the_last_join(spark):
    t = Tables.from_dir(spark, data_dir("sf0.001"))
    t = t.with_frames(month_end_balances=balances.month_end_balances(t))
    days = [dt.date(2026, 5, 31), jobs.REPORT_DATE]
    lines = plan(history.store_reports(t, days, t)).splitlines()
    explode = next(i for i, line in enumerate(lines) if "Generate explode(report_dates" in line)
    assert explode < next(i for i, line in enumerate(lines) if "Join" in line)


def test_continued_ages_shuffle_days_once(spark):
    t = Tables.from_dir(spark, data_dir("sf0.001"))
    text = plan(ageing.continue_ages(t, jobs.REPORT_DATE))
    assert text.count("REPARTITION_BY_COL") == 1 and "Join" not in text


def test_forecast_sums_units_once_per_four_weeks(spark):
    assert plan(jobs.demand_forecast(spark, data_dir("sf0.001"))).count("partial_sum(") <= 1


def _above_windows(text: str) -> list[str]:
    lines = text.splitlines()
    return lines[:next(i for i, line in enumerate(lines) if "Window [" in line)]


def test_batch_totals_come_from_the_windows_themselves(spark):
    # A grouping on top of the windows would hold every day of a task once more.
    assert not any("Aggregate" in line for line in _above_windows(plan(jobs.batch_report(spark, data_dir("sf0.001")))))


def test_item_report_merges_stores_with_sums_of_fixed_size(spark):
    assert "ObjectHashAggregate" not in plan(jobs.item_report(spark, data_dir("sf0.001")))


def test_dead_stock_takes_its_totals_from_the_windows(spark):
    assert not any("Aggregate" in line for line in _above_windows(plan(jobs.dead_stock(spark, data_dir("sf0.001")))))
