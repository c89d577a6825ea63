"""Extraction from a source system and conforming extracts to the target schema.

A source is either a JDBC database (``spark.read.jdbc``; the cutoff predicate is pushed into the
database query and the read can be split on a numeric column) or a folder of Parquet tables already in
the target shape. Conforming renames columns, cuts datetimes to dates and casts quantities and prices to
``decimal(18,4)`` under ANSI rules, so a value that does not fit fails the job instead of being rounded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.schemas import FACTS, SOURCE_SPECS, TABLE_SCHEMAS, SourceSpec
from stockroom.sources.tables import Tables

FLOOR = "2000-01-01"


def collapse_prices(raw: DataFrame) -> DataFrame:
    """One row per ``sal_barcode``; barcode, cpu and mrp are each the group's own maximum.

    The three maxima are independent, so one output row may combine values from different rows. A
    column NULL in every row of its group stays NULL.
    """
    return raw.groupBy("sal_barcode").agg(
        F.max("barcode").alias("barcode"), F.max("cpu").alias("cpu"), F.max("mrp").alias("mrp")
    ).select("barcode", "sal_barcode", "cpu", "mrp")


def conform(df: DataFrame, target: str, source_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Bring an extract to ``target``'s columns, order and types, keeping values and NULLs.

    ``source_columns`` lists the extract's columns in target order (default: the target names).
    Dates are cut from datetimes; a number that the target's decimals cannot hold exactly fails the job.
    """
    schema = TABLE_SCHEMAS[target]
    cols = source_columns or tuple(f.name for f in schema.fields)
    if len(cols) != len(schema.fields):
        raise ValueError(f"{target}: {len(cols)} source columns for {len(schema.fields)} target columns")
    out = []
    for src, field in zip(cols, schema.fields):
        c = F.col(src)
        if field.dataType.typeName() == "date":
            c = F.to_date(c)
        fitted = c.cast(field.dataType)
        if field.dataType.typeName() == "decimal" and df.schema[src].dataType != field.dataType:
            wrong = F.raise_error(F.concat(F.lit(f"{target}.{field.name} cannot hold "), c.cast("string")))
            fitted = F.when(c.isNull() | F.coalesce(fitted == c, F.lit(False)), fitted).otherwise(wrong.cast(field.dataType))
        out.append(fitted.alias(field.name))
    return df.select(*out)


def extract_master(t: Tables, target: str) -> DataFrame:
    """Every row of a master table, in target shape (the price feed is collapsed per batch)."""
    df = conform(t[target], target)
    return collapse_prices(df) if target == "product_stock" else df


def extract_since(t: Tables, target: str, cutoff) -> DataFrame:
    """Fact rows dated on or after ``cutoff`` with no upper bound; NULL-dated rows are never read."""
    return conform(t[target], target).filter(F.col("txn_date") >= F.lit(cutoff).cast("date"))


@dataclass(frozen=True)
class DateSlice:
    """The rows of a fact dated from ``first`` to ``last``, both included; ``last`` is open when ``None``."""

    first: dt.date
    last: dt.date | None
    rows: int

    def predicate(self, column: str) -> str:
        """The slice as a condition for a database or for Spark."""
        since = f"{column} >= '{self.first}'"  # before the next day, as source columns may hold times
        return since if self.last is None else f"{since} AND {column} < '{self.last + dt.timedelta(days=1)}'"


def plan_slices(days: Iterable[tuple[dt.date, int]], cutoff: dt.date, slices: int) -> list[DateSlice]:
    """Cut the time from ``cutoff`` on into slices of at most a ``slices``-th of the rows, in whole days.

    ``days`` gives the number of rows per date, one entry per calendar day at most. A day that alone exceeds the
    limit is a slice of its own. Every date belongs to exactly one slice; some slices may be empty.
    """
    days = sorted((day, n) for day, n in days if day >= cutoff)
    limit = -(-sum(n for _, n in days) // slices)
    out, start, rows, one = [], cutoff, 0, dt.timedelta(days=1)
    for day, n in days:
        if rows + n > limit and day > start:
            out.append(DateSlice(start, day - one, rows))
            start, rows = day, 0
        if n > limit:
            out.append(DateSlice(day, day, n))
            start = day + one
        else:
            rows += n
    return [*out, DateSlice(start, None, rows)]


def read_slices(read: Callable[[DateSlice], DataFrame], slices: Sequence[DateSlice]) -> DataFrame:
    """All slices as one extract, each read by a query of its own, side by side; ``slice_no`` counts from 1."""
    parts = [read(s).withColumn("slice_no", F.lit(i)) for i, s in enumerate(slices, 1)]
    return reduce(DataFrame.unionByName, parts)


def sliced_extraction(t: Tables, cutoff: dt.date, slices: int) -> DataFrame:
    """``table_name, slice_no, from_date, to_date, row_count``: every fact read in date slices."""
    found = []
    for fact in FACTS:
        rows = extract_since(t, fact, cutoff)
        plan = plan_slices(map(tuple, rows.groupBy("txn_date").count().collect()), cutoff, slices)
        counts = {r["slice_no"]: r["count"] for r in read_slices(
            lambda s: rows.filter(s.predicate("txn_date")), plan).groupBy("slice_no").count().collect()}
        found += [(fact, i, s.first, s.last, counts.get(i, 0)) for i, s in enumerate(plan, 1)]
    return t.spark.createDataFrame(found, "table_name string, slice_no int, from_date date, to_date date, row_count bigint")


def jdbc_day_counts(spec: SourceSpec, cutoff) -> str:
    """The SELECT that counts a fact's rows per date at the source."""
    day = f"CAST({spec.date_column} AS DATE)"
    return f"SELECT {day} AS day, COUNT(*) AS row_count FROM {spec.source_table} WHERE {spec.date_column} >= '{cutoff}' GROUP BY {day}"


def jdbc_query(spec: SourceSpec, cutoff=None) -> str:
    """The SELECT sent to the source for one table (cutoff bound inline; prices collapsed per batch)."""
    cols = ", ".join(spec.source_columns)
    if spec.target == "product_stock":
        barcode, batch, *prices = spec.source_columns
        maxima = ", ".join(f"MAX({c}) AS {c}" for c in (barcode, *prices))
        return f"SELECT {batch}, {maxima} FROM {spec.source_table} GROUP BY {batch}"
    sql = f"SELECT {cols} FROM {spec.source_table}"
    if spec.is_fact and cutoff is not None:
        sql += f" WHERE {spec.date_column} >= '{cutoff}'"
    return sql


def read_jdbc(spark, url: str, target: str, cutoff=None, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, date_slices: int = 8) -> DataFrame:
    """Extract one table from a JDBC source and conform it.

    A fact with a cutoff is read in ``date_slices`` queries of similar size, which the source answers side by side. With
    ``partition_column`` and bounds the read is split into ``num_partitions`` by that column instead.
    """
    spec = SOURCE_SPECS[target]
    if spec.is_fact and cutoff is not None and date_slices > 1 and partition_column is None:
        options = {"fetchsize": "10000", **(properties or {})}
        counts = spark.read.jdbc(url, f"({jdbc_day_counts(spec, cutoff)}) days", properties=options).collect()
        plan = plan_slices([(r[0], int(r[1])) for r in counts], dt.date.fromisoformat(str(cutoff)), date_slices)
        rows = spark.read.jdbc(url, f"({jdbc_query(spec)}) src", predicates=[s.predicate(spec.date_column) for s in plan], properties=options)
        return conform(rows, target, spec.source_columns)
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", "10000")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("dbtable", f"({jdbc_query(spec, cutoff)}) src")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return conform(reader.load(), target, spec.source_columns)
