"""Find and reload published months that no longer match the source.

A refresh never picks up changes older than its overlap. Here every month is compared by checksums first,
which needs no shuffle of rows; only months whose checksums differ are compared row by row and reloaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.columns import month_start
from stockroom.plans import storage
from stockroom.plans.refresh import FLOOR, Published, Source, extract, month_paths, published, republish, write_months
from stockroom.schemas import FACTS
from stockroom.sources.tables import Tables, read_table


def month_checksums(rows: DataFrame) -> DataFrame:
    """``month, n, sums``: row count and two sums of row hashes, the same whatever the order of the rows."""
    values = [*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(month_start().alias("month")).agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"))


def differing_months(source: Source, copy: Tables) -> dict[str, list]:
    """For each fact, the months whose rows differ; at most one entry per fact and calendar month.

    Rows that no refresh reads, without a date or dated before ``FLOOR``, are left out on both sides.
    """
    parts = [month_checksums(rows).withColumn("table_name", F.lit(fact))
             for fact in FACTS for rows in (extract(source, fact, FLOOR), copy[fact].filter(F.col("txn_date") >= F.lit(FLOOR).cast("date")))]
    found = reduce(DataFrame.unionByName, parts).groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("sides"), F.count_distinct("n", "sums").alias("versions"))
    out: dict[str, list] = {}
    for r in found.filter("sides < 2 or versions > 1").orderBy("month").collect():
        out.setdefault(r["table_name"], []).append(r["month"])
    return out


def within(rows: DataFrame, months: list) -> DataFrame:
    """Rows of the given months; the outer bounds reach the scan."""
    last = F.last_day(F.lit(months[-1]))
    return rows.filter(F.col("txn_date").between(F.lit(months[0]), last) & month_start().isin(months))


def row_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """``month, missing_rows, surplus_rows``: rows only in the source or only in the copy, repeats counted."""
    both = source.withColumn("side", F.lit(1)).unionByName(copy.withColumn("side", F.lit(-1)))
    rows = both.groupBy(*source.columns).agg(F.sum("side").alias("extra")).filter("extra <> 0")
    return rows.groupBy(month_start().alias("month")).agg(
        F.sum(F.greatest("extra", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("extra"), F.lit(0))).alias("surplus_rows"))


def reload_drifted_months(spark: SparkSession, source: Source, target: str, now) -> DataFrame:
    """Replace every published month that differs from the source, all in one commit; report the differences.

    Returns ``table_name, month, missing_rows, surplus_rows, row_count`` (the month's rows after the reload).
    Months that match stay as they are; without differences nothing is published. If another writer commits
    meanwhile, the comparison starts again.
    """
    if published(spark, target) is None:
        raise ValueError(f"{target} holds no published tables")
    schema = "table_name string, month date, missing_rows bigint, surplus_rows bigint, row_count bigint"
    differences: list[DataFrame] = []

    def build(data: str, live: Published) -> dict[str, list[str]]:
        differences.clear()
        out = {}
        for fact, months in differing_months(source, live.tables(spark)).items():
            old, kept = month_paths(live.paths[fact], months)
            new = write_months(spark, within(extract(source, fact, months[0]), months), storage.join(data, fact))
            loaded = read_table(spark, fact, new)
            counts = loaded.groupBy(month_start().alias("month")).agg(F.count(F.lit(1)).alias("row_count"))
            found = row_differences(loaded, read_table(spark, fact, old)).join(counts, "month", "left")
            differences.append(found.select(F.lit(fact).alias("table_name"), "month", "missing_rows", "surplus_rows",
                                            F.coalesce("row_count", F.lit(0)).alias("row_count")))
            out[fact] = kept + new
        return out

    republish(spark, target, build, now)
    return reduce(DataFrame.unionByName, differences) if differences else spark.createDataFrame([], schema)
