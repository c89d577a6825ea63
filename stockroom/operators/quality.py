"""Data-quality checks: repeated master keys, NOT NULL violations and profiles of dirty inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import status_norm
from stockroom.schemas import FACTS, NOT_NULL
from stockroom.sources.tables import Tables


class IntegrityError(ValueError):
    """A master has a repeated key, or a published table would get a NULL in a NOT NULL column."""


def duplicate_keys(df: DataFrame, key: str, table_name: str, collation: str | None = None) -> DataFrame:
    """``table_name, key_value, n``: non-NULL key values occurring in more than one row.

    Values compare exactly by default. ``collation`` (for example ``"UTF8_LCASE_RTRIM"``) compares them
    as a source database would that ignores case and trailing spaces.
    """
    k = F.col(key) if collation is None else F.collate(F.col(key), collation)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(k.alias("key_value"))
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "n")
    )


def source_duplicate_keys(t: Tables, collation: str | None = None) -> DataFrame:
    """Repeated codes in the store and item masters; any row must stop a refresh."""
    return duplicate_keys(t.store_master, "store_code", "store_master", collation).unionByName(
        duplicate_keys(t.product_file, "barcode", "product_file", collation)
    )


def first_duplicate(df: DataFrame, key: str, collation: str | None = None) -> str | None:
    """One repeated non-NULL key value, or ``None``. Reads at most one result row."""
    rows = duplicate_keys(df, key, "", collation).select("key_value").limit(1).collect()
    return rows[0][0] if rows else None


def require_unique(checks: Iterable[tuple[str, DataFrame, str]], collation: str | None = None) -> None:
    """Raise :class:`IntegrityError` naming the first table (in the given order) with a repeated key.

    All tables are checked in one job: each contributes at most one repeated value, and the first
    failing table in the given order is reported.
    """
    checks = list(checks)
    parts = None
    for pos, (table_name, df, key) in enumerate(checks):
        part = duplicate_keys(df, key, table_name, collation).select(
            F.lit(pos).alias("pos"), F.col("key_value").cast("string").alias("key_value")).limit(1)
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        return
    found = sorted((r["pos"], r["key_value"]) for r in parts.collect())
    if found:
        pos, bad = found[0]
        table_name, _, key = checks[pos]
        raise IntegrityError(f"{table_name} has repeated {key} {bad!r}")


def master_integrity(t: Tables) -> DataFrame:
    """One row ``ok = true`` when store, item and collapsed price masters have unique keys; else raise."""
    from stockroom.sources.extract import collapse_prices

    require_unique(
        [
            ("store_master", t.store_master, "store_code"),
            ("product_file", t.product_file, "barcode"),
            ("product_stock", collapse_prices(t.product_stock), "sal_barcode"),
        ]
    )
    return t.spark.createDataFrame([(True,)], "ok boolean")


def null_counts(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    """``table_name, column_name, violations``: rows with NULL in each column, one pass over ``df``."""
    columns = list(columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(columns)}, {stack}) AS (column_name, violations)"
    )


def constraint_violations(t: Tables, tables: Iterable[str] | None = None) -> DataFrame:
    """NULL counts for every NOT NULL column of the tables a refresh publishes, zeros included."""
    from stockroom.sources.extract import collapse_prices

    out = None
    for name in tables or NOT_NULL:
        df = collapse_prices(t.product_stock) if name == "product_stock" else t[name]
        part = null_counts(df, name, NOT_NULL[name])
        out = part if out is None else out.unionByName(part)
    return out


def price_conflicts(t: Tables) -> DataFrame:
    """Batches whose raw price rows disagree on barcode, cpu or mrp (non-NULL values, exact).

    Disagreement is ``min != max`` per column, so only the barcode count needs a distinct aggregate.
    """
    ps = t.product_stock
    differs = None
    for c in ("barcode", "cpu", "mrp"):
        d = F.min(c) != F.max(c)
        differs = d if differs is None else differs | d
    return (
        ps.groupBy("sal_barcode")
        .agg(
            F.count("*").alias("price_rows"),
            F.count_distinct("barcode").alias("barcodes"),
            F.min("cpu").alias("min_cpu"),
            F.max("cpu").alias("max_cpu"),
            F.min("mrp").alias("min_mrp"),
            F.max("mrp").alias("max_mrp"),
            F.coalesce(differs, F.lit(False)).alias("_differs"),
        )
        .filter("_differs")
        .select("sal_barcode", "price_rows", "barcodes", "min_cpu", "max_cpu", "min_mrp", "max_mrp")
    )


# Statuses each fact's ledger arm drops; the receipt arm drops none.
DROPPED_STATUSES = {
    "purchase_rcv_details": ("REJECTED", "PENDING"),
    "store_delivery_receive": (),
    "store_delivery_details": ("REJECTED",),
    "store_dml": ("REJECTED",),
    "purchase_return_details": ("REJECTED",),
}


def status_profile(t: Tables) -> DataFrame:
    """``table_name, status_norm, row_count, counted`` for every fact with a status column."""
    out = None
    for name, dropped in DROPPED_STATUSES.items():
        norm = status_norm("status")
        counted = (
            F.lit(True) if not dropped else ~F.coalesce(F.col("status_norm").isin(list(dropped)), F.lit(False))
        )
        part = (
            t[name]
            .groupBy(norm.alias("status_norm"))
            .agg(F.count("*").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "status_norm", "row_count", counted.alias("counted"))
        )
        out = part if out is None else out.unionByName(part)
    return out


def never_extracted_rows(t: Tables, run_date, floor="2000-01-01") -> DataFrame:
    """Per fact: NULL-dated rows, rows before the extraction floor and rows after ``run_date``."""
    out = None
    d = F.col("txn_date")
    for name in FACTS:
        part = t[name].agg(
            F.count_if(d.isNull()).alias("null_dated"),
            F.count_if(d < F.lit(floor).cast("date")).alias("pre_floor"),
            F.count_if(d > F.lit(run_date)).alias("future_dated"),
        ).select(F.lit(name).alias("table_name"), "null_dated", "pre_floor", "future_dated")
        out = part if out is None else out.unionByName(part)
    return out


def shared_store_names(t: Tables) -> DataFrame:
    """``store_name, store_codes``: names carried by two or more distinct store codes."""
    return (
        t.store_master.groupBy("store_name")
        .agg(F.sort_array(F.collect_set("store_code")).alias("store_codes"))
        .filter(F.size("store_codes") > 1)
    )


def orphan_movements(t: Tables) -> DataFrame:
    """Ledger movements naming a store or item missing from the masters, per movement type.

    The ledger is first reduced to one row per movement type, store and item (map-side combined), and
    only those rows are matched against the masters, so the full ledger is never shuffled by item code.
    """
    from stockroom.operators.ledger import stock_ledger

    per_code = stock_ledger(t).groupBy("source_type", "store_code", "barcode").agg(
        F.count("*").alias("row_count"), F.sum("in_qty").alias("in_qty"), F.sum("out_qty").alias("out_qty"))
    stores = t.store_master.select("store_code").distinct().withColumn("_store_known", F.lit(True))
    items = t.product_file.select("barcode").distinct().withColumn("_item_known", F.lit(True))
    tagged = per_code.join(stores, "store_code", "left").join(items, "barcode", "left")
    s_miss = F.col("_store_known").isNull()
    i_miss = F.col("_item_known").isNull()
    missing = F.when(s_miss & i_miss, "both").when(s_miss, "store").when(i_miss, "item")
    return (
        tagged.withColumn("missing", missing)
        .filter(F.col("missing").isNotNull())
        .groupBy("source_type", "missing")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("in_qty").cast("decimal(28,4)").alias("in_qty"),
            F.sum("out_qty").cast("decimal(28,4)").alias("out_qty"),
        )
    )
