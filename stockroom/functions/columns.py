"""Column helpers: status tests, optional list filters, search patterns and decimal casts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.schemas import QTY, VALUE


def status_norm(col: str | Column = "status") -> Column:
    """Status compared after upper-casing and trimming spaces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def status_passes(dropped: Iterable[str], col: str | Column = "status") -> Column:
    """True unless the normalised status is one of ``dropped``; NULL, empty and unknown pass."""
    dropped = list(dropped)
    if not dropped:
        return F.lit(True)
    return ~F.coalesce(status_norm(col).isin(dropped), F.lit(False))


def in_list(col: str | Column, values: Sequence[str] | None) -> Column | None:
    """Optional list filter: ``None`` means no filter, an empty list matches nothing.

    A NULL attribute never matches a list.
    """
    if values is None:
        return None
    c = F.col(col) if isinstance(col, str) else col
    if len(values) == 0:
        return F.lit(False)
    return F.coalesce(c.isin(list(values)), F.lit(False))


def apply_filters(df, *conditions: Column | None):
    """Filter by every condition that is not ``None``."""
    for cond in conditions:
        if cond is not None:
            df = df.filter(cond)
    return df


def qty(col: str | Column) -> Column:
    """Aggregated quantity as ``decimal(19,4)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(QTY)


def value(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times price, exact: ``decimal(19,4) * decimal(18,4) -> decimal(38,8)``."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast(QTY) * p).cast(VALUE)


def like_pattern(search: str) -> str:
    """Turn a search text into a case-insensitive ``ilike`` pattern for "contains".

    ``%`` and ``_`` stay wildcards. A backslash makes the next ``%``, ``_`` or backslash literal; before
    any other character (or at the end) it is dropped, as Spark only accepts those three escapes.
    """
    out: list[str] = []
    i = 0
    while i < len(search):
        ch = search[i]
        if ch == "\\":
            nxt = search[i + 1] if i + 1 < len(search) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def coalesce_zero(col: str | Column) -> Column:
    """NULL to zero, keeping the column's decimal type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast(QTY))


def month_start(col: str | Column = "txn_date") -> Column:
    """First day of the month of a date column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
