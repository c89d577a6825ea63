"""Pure ``DataFrame -> DataFrame`` operators over a :class:`stockroom.sources.tables.Tables` bundle."""

import re
from pathlib import Path


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns over the tables registered as views.

    These statements are independent restatements of each query, used to test the Spark plans. A name in
    braces, such as ``{stock_ledger}``, stands for that query's own statement; ``_before`` after it, for the one a year
    earlier.
    """
    if name.endswith("_before"):
        return expected_sql(name.removesuffix("_before")).replace("DATE '2026-06-30'", "DATE '2025-06-30'")
    for folder in (Path(__file__).parent, Path(__file__).parent.parent / "sources"):
        path = folder / f"{name}.sql"
        if path.exists():
            return re.sub(r"\{(\w+)\}", lambda m: expected_sql(m[1]), path.read_text())
    raise KeyError(f"no expected-result SQL for {name!r}")
