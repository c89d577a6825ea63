"""Test tables: folders on disk and small in-memory bundles, whose rows are all made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from stockroom.schemas import TABLE_SCHEMAS
from stockroom.sources.tables import Tables

JAN = 2024


def data_dir(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def day(n: int | None) -> dt.date | None:
    return None if n is None else dt.date(JAN, 1, n)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def make_tables(spark, **rows) -> Tables:
    """A bundle whose tables are built from dicts of column values; missing tables are empty."""
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        data = []
        for r in rows.get(name, []):
            vals = []
            for f in schema.fields:
                v = r.get(f.name)
                if f.dataType.typeName() == "decimal":
                    v = dec(v)
                vals.append(v)
            data.append(tuple(vals))
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, frames=frames)


def batch(code: str) -> dict:
    """Item and batch codes of batch ``I1-a``: barcode ``I1``."""
    return {"barcode": code.split("-")[0], "sal_barcode": code}
