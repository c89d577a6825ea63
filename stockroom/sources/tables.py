"""The table bundle handed to every operator.

Tables are read lazily from Parquet with their declared schema (no inference, no footer merging), so
column pruning and predicate pushdown reach the scan. A table can be one Parquet file, a directory of
files, or a list of directories (the month segments the refresh job publishes).
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockroom.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, name: str, paths: str | Sequence[str]) -> DataFrame:
    """Read table ``name`` from one path or several, with its declared schema."""
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if isinstance(paths, str):
        return reader.parquet(paths)
    if not paths:
        return spark.createDataFrame([], TABLE_SCHEMAS[name])
    return reader.parquet(*paths)


class Tables:
    """Lazily read inputs, addressed by table name (``t.sale``, ``t["sale"]``).

    ``locations`` maps a table name to a path or list of paths. Tables may also be supplied as
    DataFrames through ``frames``, which take precedence (used for derived or in-memory inputs).
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str | Sequence[str]] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._locations = dict(locations or {})
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "Tables":
        """Bundle for a folder that holds one ``<name>.parquet`` per table."""
        return cls(spark, {name: table_path(tables_dir, name) for name in TABLE_SCHEMAS})

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables replaced by DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self._locations, merged)

    def has(self, name: str) -> bool:
        if name in self._frames:
            return True
        loc = self._locations.get(name)
        if loc is None:
            return False
        if isinstance(loc, str):
            return "://" in loc or os.path.exists(loc)
        return True

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in self._locations:
            raise KeyError(f"no location for table {name!r}")
        df = read_table(self.spark, name, self._locations[name])
        self._frames[name] = df
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(sorted(set(self._locations) | set(self._frames)))
