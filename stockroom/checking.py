"""Comparing a Spark result with a DuckDB statement over the same Parquet tables.

Used by the tests: rows are normalised (decimals to their exact value, dates to ISO text, arrays to
tuples, floats rounded) and compared as multisets, since most queries have no defined order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

TABLES = (
    "store_master", "product_file", "product_stock", "purchase_rcv_details", "purchase_return_details",
    "store_delivery_details", "store_delivery_receive", "sale", "store_dml", "inv_tracking_summary",
    "user_store_access", "user_category_access",
)


def duckdb_connection(tables_dir: str):
    """An in-memory DuckDB connection with one view per table of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(v)) if False else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalise(cur.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), normalise(df.collect())


def multiset_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"only in first ({sum((ca - cb).values())}): {only_a}\nonly in second ({sum((cb - ca).values())}): {only_b}"
