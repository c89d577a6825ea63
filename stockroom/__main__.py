"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m stockroom <job> <tables_dir> <out_dir> [--as-of YYYY-MM-DD] [--user-id ID]
                        [--always-list CODE ...] [--stores CODE ...]

``<job>`` is any function of :mod:`stockroom.plans.jobs` (``store_report``, ``item_report``,
``pending_stock``, ...). ``<out_dir>`` must not exist yet; files are written in no particular order, which
saves a sort. The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are taken from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from stockroom.plans import jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="stockroom")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--user-id")
    parser.add_argument("--always-list", nargs="*")
    parser.add_argument("--stores", nargs="*")
    args = parser.parse_args(argv)

    fn = getattr(jobs, args.job, None)
    if fn is None or not callable(fn) or args.job.startswith("_") or args.job == "tables":
        parser.error(f"unknown job {args.job!r}")
    accepted = inspect.signature(fn).parameters
    kwargs = {"sort": False} if "sort" in accepted else {}
    for name, value in (("as_of", args.as_of), ("user_id", args.user_id), ("always_list", args.always_list),
                        ("stores", args.stores)):
        if value is not None:
            if name not in accepted:
                parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
            kwargs[name] = value
    spark = SparkSession.builder.appName(f"stockroom-{args.job}").getOrCreate()
    fn(spark, args.tables_dir, **kwargs).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
