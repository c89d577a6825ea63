"""One job per report, lookup and check, over a folder holding one ``<table>.parquet`` per table.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and returns a lazy DataFrame;
``tables_dir`` is either a folder of ``<table>.parquet`` files or a target published by the refresh job;
nothing is computed until the caller acts on it. Defaults describe the standard nightly run: the report
date ``REPORT_DATE`` and the central warehouse as the always-listed store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import access, ageing, balances, ledger, planning, quality, reports, sales, transfers, trends, valuation
from stockroom.plans import table_functions
from stockroom.sources import extract
from stockroom.sources.tables import Tables

REPORT_DATE = dt.date(2026, 6, 30)
CENTRAL_WAREHOUSE = "700000001"
ALWAYS_LIST = (CENTRAL_WAREHOUSE,)
SPAN_FIRST_MONTH = dt.date(2022, 1, 1)
SPAN_LAST_MONTH = dt.date(2026, 12, 1)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables of ``tables_dir``: a refresh target (its live commit) or a folder of ``<table>.parquet``."""
    from stockroom.plans import refresh, storage

    if storage.exists(spark, storage.join(tables_dir, "_commits")):
        return refresh.read_published(spark, tables_dir)
    return Tables.from_dir(spark, tables_dir)


# Ledger and balances ---------------------------------------------------------------------------------

def stock_ledger(spark, tables_dir) -> DataFrame:
    return ledger.stock_ledger(tables(spark, tables_dir))


def stock_qty(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return balances.stock_qty(tables(spark, tables_dir), as_of, stores)


def opening_onhand(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return balances.opening_onhand(tables(spark, tables_dir), as_of, stores)


def pending_stock(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return balances.pending_stock(tables(spark, tables_dir), as_of, stores)


def lifetime_sales(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return balances.lifetime_sales(tables(spark, tables_dir), as_of, stores)


def movement_history(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return balances.movement_history(tables(spark, tables_dir), as_of, stores)


def stock_position(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return balances.stock_position(tables(spark, tables_dir), as_of, stores)


# Time in stock --------------------------------------------------------------------------------------

def running_balance(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return ageing.running_balance(tables(spark, tables_dir), as_of, stores)


def stock_cycles(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return ageing.stock_cycles(tables(spark, tables_dir), as_of, stores)


def batch_stock_age(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return ageing.batch_stock_age(tables(spark, tables_dir), as_of, stores)


def stock_islands(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return ageing.stock_islands(tables(spark, tables_dir), as_of, stores)


def item_stock_age(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return ageing.item_stock_age(tables(spark, tables_dir), as_of, stores)


# Valuation and reports ------------------------------------------------------------------------------

def valued_position(spark, tables_dir, as_of=REPORT_DATE, stores=None, categories=None,
                    sub_categories=None) -> DataFrame:
    return valuation.valued_position(tables(spark, tables_dir), as_of, stores, categories, sub_categories)


def listed_position(spark, tables_dir, as_of=REPORT_DATE, stores=None, categories=None, sub_categories=None,
                    always_list=ALWAYS_LIST) -> DataFrame:
    return valuation.listed_position(tables(spark, tables_dir), as_of, stores, categories, sub_categories,
                                     always_list)


def store_report(spark, tables_dir, as_of=REPORT_DATE, stores=None, categories=None, sub_categories=None,
                 user_id=None, always_list=ALWAYS_LIST, sort=True) -> DataFrame:
    return reports.store_report(tables(spark, tables_dir), as_of, stores, categories, sub_categories, user_id,
                                always_list, sort)


def item_report(spark, tables_dir, as_of=REPORT_DATE, stores=None, categories=None, sub_categories=None,
                user_id=None, always_list=ALWAYS_LIST, sort=True) -> DataFrame:
    return reports.item_report(tables(spark, tables_dir), as_of, stores, categories, sub_categories, user_id,
                               always_list, sort)


def batch_report(spark, tables_dir, as_of=REPORT_DATE, stores=None, categories=None, sub_categories=None,
                 user_id=None, always_list=ALWAYS_LIST, sort=True) -> DataFrame:
    return reports.batch_report(tables(spark, tables_dir), as_of, stores, categories, sub_categories, user_id,
                                always_list, sort)


def batch_search(spark, tables_dir, search="199%-0_", as_of=REPORT_DATE, stores=None, categories=None,
                 sub_categories=None, user_id=None, always_list=ALWAYS_LIST, sort=True) -> DataFrame:
    return reports.batch_search(tables(spark, tables_dir), as_of, search, stores, categories, sub_categories,
                                user_id, always_list, sort)


def dead_stock(spark, tables_dir, as_of=REPORT_DATE, idle_days=90, leave_out=(CENTRAL_WAREHOUSE,)) -> DataFrame:
    return reports.dead_stock(tables(spark, tables_dir), as_of, idle_days, leave_out=leave_out)


def category_valuation(spark, tables_dir, as_of=REPORT_DATE, always_list=ALWAYS_LIST) -> DataFrame:
    return reports.category_valuation(tables(spark, tables_dir), as_of, always_list=always_list)


def report_reconciliation(spark, tables_dir, as_of=REPORT_DATE, always_list=ALWAYS_LIST) -> DataFrame:
    return reports.report_reconciliation(tables(spark, tables_dir), as_of, always_list)


def scoped_store_report_all_users(spark, tables_dir, as_of=REPORT_DATE, always_list=ALWAYS_LIST) -> DataFrame:
    return reports.scoped_store_report_all_users(tables(spark, tables_dir), as_of, always_list)


def year_on_year_stock(spark, tables_dir, now=REPORT_DATE, before=dt.date(2025, 6, 30), always_list=ALWAYS_LIST) -> DataFrame:
    """Each store's stock and sales compared with an earlier date, by two calls of the store report in SQL."""
    table_functions.register_functions(spark, tables(spark, tables_dir), always_list)
    return spark.sql(table_functions.YEAR_ON_YEAR, {"now": now, "before": before})


# Planning -------------------------------------------------------------------------------------------

def stock_turnover(spark, tables_dir, start=SPAN_FIRST_MONTH, as_of=REPORT_DATE) -> DataFrame:
    return planning.stock_turnover(tables(spark, tables_dir), start, as_of)


def stock_arrival_age(spark, tables_dir, as_of=REPORT_DATE) -> DataFrame:
    return planning.stock_arrival_age(tables(spark, tables_dir), as_of)


def replenishment_plan(spark, tables_dir, as_of=REPORT_DATE, warehouse=CENTRAL_WAREHOUSE, days=28) -> DataFrame:
    return planning.replenishment_plan(tables(spark, tables_dir), as_of, warehouse, days)


def demand_forecast(spark, tables_dir, as_of=REPORT_DATE) -> DataFrame:
    return planning.demand_forecast(tables(spark, tables_dir), as_of)


# Sales ----------------------------------------------------------------------------------------------

def gross_margin(spark, tables_dir) -> DataFrame:
    return sales.gross_margin(tables(spark, tables_dir))


def bought_together(spark, tables_dir, min_invoices=3) -> DataFrame:
    return sales.bought_together(tables(spark, tables_dir), min_invoices)


def stockout_losses(spark, tables_dir, as_of=REPORT_DATE, days=364, min_days=28) -> DataFrame:
    return sales.stockout_losses(tables(spark, tables_dir), as_of, days, min_days)


# Entitlements and lookups ---------------------------------------------------------------------------

def allowed_stores(spark, tables_dir) -> DataFrame:
    return access.allowed_stores(tables(spark, tables_dir))


def allowed_categories(spark, tables_dir) -> DataFrame:
    return access.allowed_categories(tables(spark, tables_dir))


def visible_stores(spark, tables_dir) -> DataFrame:
    return access.visible_stores(tables(spark, tables_dir))


def all_stores(spark, tables_dir) -> DataFrame:
    return access.all_stores(tables(spark, tables_dir))


def all_categories(spark, tables_dir) -> DataFrame:
    return access.all_categories(tables(spark, tables_dir))


def store_grants(spark, tables_dir) -> DataFrame:
    return access.store_grants(tables(spark, tables_dir))


def category_grants(spark, tables_dir) -> DataFrame:
    return access.category_grants(tables(spark, tables_dir))


# Data quality ---------------------------------------------------------------------------------------

def duplicate_keys(spark, tables_dir) -> DataFrame:
    return quality.source_duplicate_keys(tables(spark, tables_dir))


def master_integrity(spark, tables_dir) -> DataFrame:
    return quality.master_integrity(tables(spark, tables_dir))


def constraint_violations(spark, tables_dir) -> DataFrame:
    return quality.constraint_violations(tables(spark, tables_dir))


def collapse_prices(spark, tables_dir) -> DataFrame:
    return extract.collapse_prices(tables(spark, tables_dir).product_stock)


def price_conflicts(spark, tables_dir) -> DataFrame:
    return quality.price_conflicts(tables(spark, tables_dir))


def status_profile(spark, tables_dir) -> DataFrame:
    return quality.status_profile(tables(spark, tables_dir))


def never_extracted_rows(spark, tables_dir, run_date=dt.date(2026, 12, 31)) -> DataFrame:
    return quality.never_extracted_rows(tables(spark, tables_dir), run_date)


def shared_store_names(spark, tables_dir) -> DataFrame:
    return quality.shared_store_names(tables(spark, tables_dir))


def orphan_movements(spark, tables_dir) -> DataFrame:
    return quality.orphan_movements(tables(spark, tables_dir))


def negative_stock_exceptions(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return transfers.negative_stock_exceptions(tables(spark, tables_dir), as_of, stores)


def transfer_shortfalls(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return transfers.transfer_shortfalls(tables(spark, tables_dir), as_of, stores)


def transfer_lead_time(spark, tables_dir) -> DataFrame:
    return transfers.transfer_lead_time(tables(spark, tables_dir))


def unmatched_receipts(spark, tables_dir, as_of=REPORT_DATE) -> DataFrame:
    return transfers.unmatched_receipts(tables(spark, tables_dir), as_of)


# Trends ---------------------------------------------------------------------------------------------

def monthly_movement_summary(spark, tables_dir) -> DataFrame:
    return trends.monthly_movement_summary(tables(spark, tables_dir))


def month_end_positions(spark, tables_dir, first_month=SPAN_FIRST_MONTH, last_month=SPAN_LAST_MONTH) -> DataFrame:
    return trends.month_end_positions(tables(spark, tables_dir), first_month, last_month)


def past_price_valuation(spark, tables_dir, first_month=SPAN_FIRST_MONTH, last_month=SPAN_LAST_MONTH) -> DataFrame:
    return trends.past_price_valuation(tables(spark, tables_dir), first_month, last_month)


def stock_age_quantiles(spark, tables_dir, as_of=REPORT_DATE, stores=None) -> DataFrame:
    return trends.stock_age_quantiles(tables(spark, tables_dir), as_of, stores)


def approx_moved_batches(spark, tables_dir) -> DataFrame:
    return trends.approx_moved_batches(tables(spark, tables_dir))


# Extraction -----------------------------------------------------------------------------------------

def extract_master(spark, tables_dir, table="product_file") -> DataFrame:
    return extract.extract_master(tables(spark, tables_dir), table)


def extract_since(spark, tables_dir, table="sale", cutoff=dt.date(2026, 11, 15)) -> DataFrame:
    return extract.extract_since(tables(spark, tables_dir), table, cutoff)


def sliced_extraction(spark, tables_dir, cutoff=dt.date(2000, 1, 1), slices=8) -> DataFrame:
    """Read every fact in date slices of similar size and report each slice's dates and rows."""
    return extract.sliced_extraction(tables(spark, tables_dir), cutoff, slices)


def conform(spark, tables_dir, table="store_delivery_receive") -> DataFrame:
    return extract.conform(tables(spark, tables_dir)[table], table)
