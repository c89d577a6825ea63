"""Incremental, all-or-nothing refresh of the ten published tables (write, audit, publish).

A run validates the source masters, extracts each table (masters whole, facts from their cutoff with no
upper bound), writes the extracts to a staging area of its own, audits them, builds new table versions
and finally publishes every table and the high-water marks with one commit record. Readers resolve the
latest commit record, so they see the previous state or the new one, never a mix. Staging is removed
whether the run succeeds or fails; a failed run's new versions are removed too.

Layout under ``target``::

    _commits/seq=<n>/          commit records (one row per table: its list of data paths); highest n is live
    _applied/<run_id>          one empty file for each committed run
    _claims/, _tickets/        empty files by which writers take turns (see ``commits``)
    runs/<run_id>/<attempt>/   one attempt of a run: staging/<table>, data/<table>, marks

Facts are stored partitioned by month of ``txn_date`` (``txn_month=YYYY-MM-01``; NULL dates in the
default partition). Extracts are staged in that form already, so each extracted row is written once: a new fact
version consists of every earlier month directory before the cutoff's month, by reference, of the staged month
directories, and of a copy of the cutoff's month up to the cutoff. That month may so have two directories. Masters are
replaced whole. Grant tables can be stored beside them. Totals per month and the state of all stock ages can be
kept: every refresh then brings them up to date in its own commit.

Several writers may work at once. Each prepares its change on the live commit; if another one is published first, the
parts that it touched are built again on top of it. Of two refreshes that overlap, the one that began later has read
the newer source: the other leaves its tables alone.

A source is a bundle of tables or a function of ``(table, cutoff)`` that returns a table in target shape,
such as ``functools.partial(read_jdbc, spark, url)``: it is asked for facts from their cutoff only.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from stockroom.operators import access, history
from stockroom.operators.ageing import continue_ages
from stockroom.operators.balances import balance_from_months, month_end_balances
from stockroom.operators.quality import IntegrityError, constraint_violations, require_unique
from stockroom.plans import commits, storage
from stockroom.schemas import FACTS, GRANTS, MARK_NAMES, MASTERS, SYNC_LOG_SCHEMA, TABLE_SCHEMAS
from stockroom.sources.extract import FLOOR, collapse_prices, conform
from stockroom.sources.tables import Tables, read_table

MONTH_COL = "txn_month"
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"
COMMIT_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("table_name", StringType()),
        StructField("paths", ArrayType(StringType())),
        StructField("committed_at", StringType()),
        StructField("ticket", LongType()),
    ]
)
ALL_TABLES = MASTERS + FACTS
BALANCES, AGES = "month_end_balances", "stock_ages"
Source = Tables | Callable[[str, object], DataFrame]


class RefreshError(RuntimeError):
    """A refresh failed; nothing was published."""


# Marks and cutoffs -----------------------------------------------------------------------------------

def check_overlap(overlap_days: int) -> int:
    if not isinstance(overlap_days, int) or isinstance(overlap_days, bool) or not 1 <= overlap_days <= 365:
        raise ValueError(f"overlap_days must be an integer from 1 to 365, got {overlap_days!r}")
    return overlap_days


def refresh_cutoffs(sync_log: DataFrame | None, spark: SparkSession, overlap_days: int = 30) -> DataFrame:
    """``table, mark_name, cutoff`` per fact: ``greatest(2000-01-01, mark - overlap)``; no mark gives the floor."""
    check_overlap(overlap_days)
    facts = spark.createDataFrame([(f, MARK_NAMES[f]) for f in FACTS], "table string, mark_name string")
    if sync_log is None:
        sync_log = spark.createDataFrame([], SYNC_LOG_SCHEMA)
    marks = sync_log.select(F.col("table_name").alias("mark_name"), "last_synced_date")
    floor = F.lit(FLOOR).cast("date")
    cutoff = F.greatest(F.coalesce(F.date_sub("last_synced_date", overlap_days), floor), floor)
    return facts.join(marks, "mark_name", "left").select("table", "mark_name", cutoff.alias("cutoff"))


def advance_marks(sync_log: DataFrame | None, counts: DataFrame, run_date, now) -> DataFrame:
    """Upsert one mark per fact in ``counts`` (``table_name, rows_synced``) with ``run_date`` and ``now``.

    Marks of other names stay as they were. The date advances even when no rows came.
    """
    spark = counts.sparkSession
    new = counts.select(
        "table_name",
        F.lit(run_date).cast("date").alias("last_synced_date"),
        F.lit(now).cast("timestamp").alias("last_synced_at"),
        F.col("rows_synced").cast("bigint").alias("rows_synced"),
    )
    if sync_log is None:
        return new
    return sync_log.join(new.select("table_name"), "table_name", "left_anti").unionByName(new)


# Published state -------------------------------------------------------------------------------------

@dataclass
class Published:
    """The live commit: table name to data paths (``sync_log`` included), and the ticket of the refresh in it."""

    seq: int
    run_id: str
    paths: dict[str, list[str]]
    ticket: int = 0

    def tables(self, spark: SparkSession, through=None, since=None, months: Iterable | None = None) -> Tables:
        """The published tables; fact months after ``through``, before ``since`` (dates) or not in ``months`` (first
        days) are not read at all."""
        paths = {k: v for k, v in self.paths.items() if k in TABLE_SCHEMAS}
        first, last = [d and _first_day(d).isoformat() for d in (since, through)]
        for fact in FACTS:
            if fact in paths:
                paths[fact] = [p for p in paths[fact] if _keep_month(_month_of(p), first, last)]
                if months is not None:
                    paths[fact] = month_paths(paths[fact], months)[0]
        return Tables(spark, paths)

    def sync_log(self, spark: SparkSession) -> DataFrame:
        if "sync_log" not in self.paths:
            return spark.createDataFrame([], SYNC_LOG_SCHEMA)
        return spark.read.schema(SYNC_LOG_SCHEMA).parquet(*self.paths["sync_log"])


def _all_seqs(spark: SparkSession, target: str) -> list[int]:
    seqs = []
    for path in storage.list_dirs(spark, storage.join(target, "_commits")):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith("seq="):
            seqs.append(int(name[4:]))
    return seqs


def _latest_seq(spark: SparkSession, target: str) -> int | None:
    """Sequence number of the live commit: the largest complete ``seq=<n>`` directory under ``_commits``.

    A commit record counts only once its write job has finished (Spark's ``_SUCCESS`` marker), so a
    reader that looks while a record is being written still resolves the previous commit.
    """
    for seq in sorted(_all_seqs(spark, target), reverse=True):
        if storage.exists(spark, storage.join(target, "_commits", f"seq={seq}", "_SUCCESS")):
            return seq
    return None


def published(spark: SparkSession, target: str) -> Published | None:
    """Resolve the latest commit record of ``target`` (``None`` before the first successful run).

    Only the newest record is read, so resolving costs one directory listing and one small file
    however many runs have been committed.
    """
    seq = _latest_seq(spark, target)
    if seq is None:
        return None
    return _read_commit(spark, target, seq)


def _read_commit(spark: SparkSession, target: str, seq: int) -> Published:
    rows = spark.read.schema(COMMIT_SCHEMA).json(storage.join(target, "_commits", f"seq={seq}")).collect()
    return Published(seq, rows[0]["run_id"], {r["table_name"]: list(r["paths"]) for r in rows}, rows[0]["ticket"] or 0)


def is_committed(spark: SparkSession, target: str, run_id: str) -> bool:
    """Whether a run was committed: the live commit is its own, or a later commit left its mark."""
    live = published(spark, target)
    return live is not None and (live.run_id == run_id or storage.exists(spark, storage.join(target, "_applied", run_id)))


def read_published(spark: SparkSession, target: str, through=None) -> Tables:
    """The published tables of ``target`` as a bundle (empty tables before the first run).

    ``through`` limits the facts to the month folders up to that date's month, for reports as of a date.
    """
    pub = published(spark, target)
    if pub is None:
        return Tables(spark, frames={n: spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in ALL_TABLES})
    return pub.tables(spark, through)


# Staging and versions --------------------------------------------------------------------------------

def extract(source: Source, table: str, cutoff=None) -> DataFrame:
    """Conformed extract of one source table: masters whole (prices collapsed), facts from ``cutoff``."""
    if callable(source):
        df = source(table, cutoff)
    else:
        df = conform(source[table], table)
        if table == "product_stock":
            df = collapse_prices(df)
    if table in FACTS:
        return df.filter(F.col("txn_date") >= F.lit(cutoff).cast("date"))
    return df


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet and return the number of rows written, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def in_parallel(fn: Callable[[str], object], names: Iterable[str], workers: int = 4) -> dict[str, object]:
    """Run ``fn`` for each name as concurrent Spark jobs; wait for all of them before returning or raising."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(names)))) as pool:
        futures = {name: pool.submit(fn, name) for name in names}
        return {name: f.result() for name, f in futures.items()}


def stage(spark: SparkSession, source: Source, staging_dir: str, cutoffs: dict[str, object],
          on_staged: Callable[[str], None] | None = None, workers: int = 4) -> dict[str, int]:
    """Write each table's extract under ``staging_dir/<table>``, facts by month, and count its rows.

    Extracts run as concurrent jobs (the source gives no common snapshot across tables anyway).
    ``on_staged`` is called after each table, for progress reporting; if it raises, the run stops once
    the jobs already started have finished.
    """
    def one(table: str) -> int:
        rows, path = extract(source, table, cutoffs.get(table)), storage.join(staging_dir, table)
        # Parquet files know their number of rows: counting a written fact reads no column.
        n = read_table(spark, table, write_months(spark, rows, path)).count() if table in FACTS else write_counted(rows, path)
        if on_staged is not None:
            on_staged(table)
        return n

    return in_parallel(one, ALL_TABLES, workers)


def _table_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The data paths of all tables staged in ``folder``: one per master, one per month of a fact."""
    return {t: storage.list_dirs(spark, storage.join(folder, t)) if t in FACTS else [storage.join(folder, t)] for t in ALL_TABLES}


def replace_window(target: DataFrame, staged: DataFrame, cutoff) -> DataFrame:
    """Rows of ``target`` dated before ``cutoff`` or NULL-dated, plus every staged row.

    No key is needed: everything inside the window is replaced, so edits and deletions there are
    captured, while changes dated before the cutoff are never picked up.
    """
    d = F.col("txn_date")
    return target.filter((d < F.lit(cutoff).cast("date")) | d.isNull()).unionByName(staged)


def _first_day(date) -> dt.date:
    return dt.date.fromisoformat(str(date)).replace(day=1)


def _keep_month(month: str | None, first: str | None, last: str | None) -> bool:
    if month is None or month == NULL_MONTH:
        return True
    return (first is None or month >= first) and (last is None or month <= last)


def _month_of(path: str) -> str | None:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if not name.startswith(MONTH_COL + "="):
        return None
    return name.split("=", 1)[1]


def month_paths(paths: list[str], months: Iterable) -> tuple[list[str], list[str]]:
    """Split month directories into those of the given months (first days) and all others."""
    chosen = {str(m) for m in months}
    return [p for p in paths if _month_of(p) in chosen], [p for p in paths if _month_of(p) not in chosen]


def write_months(spark: SparkSession, rows: DataFrame, out_dir: str, date: str = "txn_date") -> list[str]:
    """Write rows partitioned by the month of ``date`` and return the month directories."""
    rows = rows.withColumn(MONTH_COL, F.trunc(date, "month"))
    # Rebalance by month: adaptive execution sizes the write tasks, splitting a month (or a key) that is
    # too big for one task and packing small months together, so every month gets a bounded number of
    # files; rows are then clustered by batch inside each file so row-group statistics stay selective.
    rows = rows.hint("rebalance", MONTH_COL).sortWithinPartitions(MONTH_COL, "barcode", "sal_barcode", date)
    rows.write.mode("overwrite").partitionBy(MONTH_COL).parquet(out_dir)
    return storage.list_dirs(spark, out_dir)


def fact_version(spark: SparkSession, table: str, previous: list[str] | None, staged: list[str], cutoff,
                 out_dir: str) -> list[str]:
    """The month directories of a fact's new version, given those of the rows staged from ``cutoff`` on.

    Month directories before the cutoff's month (and the NULL-date directory) are reused by reference.
    The cutoff's month keeps its rows dated before the cutoff, which alone are written here. From the cutoff on the
    staged directories take over, and a month with no staged rows simply disappears.
    """
    cutoff = dt.date.fromisoformat(str(cutoff))
    first_month = cutoff.replace(day=1).isoformat()
    carried, boundary = [], []
    for path in previous or []:
        month = _month_of(path)
        if month == NULL_MONTH or (month is not None and month < first_month):
            carried.append(path)
        elif month == first_month:
            boundary.append(path)
    if boundary and cutoff.day > 1:
        kept = read_table(spark, table, boundary).filter(F.col("txn_date") < F.lit(cutoff))
        carried += write_months(spark, kept, out_dir)
    return carried + staged


def balance_version(spark: SparkSession, paths: dict[str, list[str]], since, out_dir: str) -> list[str]:
    """Closing balances for the facts in ``paths``; months before ``since`` are reused, later ones written anew.

    Without stored balances every month is written.
    """
    first = _first_day(since)
    carried = [p for p in paths.get(BALANCES, []) if _month_of(p) < first.isoformat()]
    facts = Published(0, "", {f: paths[f] for f in FACTS if f in paths})
    if BALANCES in paths:
        rows = month_end_balances(facts.tables(spark, since=first), read_table(spark, BALANCES, carried), first)
    else:
        rows = month_end_balances(facts.tables(spark))
    return carried + write_months(spark, rows, out_dir, "month_end")


def age_state_date(paths: dict[str, list[str]]) -> dt.date | None:
    """The date of the kept ages: the last day of the month that their folder names."""
    found = [_month_of(p) for p in paths.get(AGES, [])]
    return (_first_day(found[0]) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1) if found else None


def age_version(spark: SparkSession, paths: dict[str, list[str]], changed_since, state_date: dt.date, out_dir: str) -> list[str]:
    """Stock ages on ``state_date``, continued from the kept ones unless movements up to their date have changed."""
    kept = age_state_date(paths)
    if kept is not None and kept == state_date and kept < dt.date.fromisoformat(str(changed_since)):
        return paths[AGES]
    facts = Published(0, "", {f: paths[f] for f in (*FACTS, AGES) if f in paths})
    return write_months(spark, _ages(spark, facts, state_date, changed_since), out_dir, "state_date")


def _ages(spark: SparkSession, live: Published, as_of, changed_since=None) -> DataFrame:
    kept, day = age_state_date(live.paths), dt.date.fromisoformat(str(as_of))
    if kept is None or kept > day or (changed_since is not None and kept >= dt.date.fromisoformat(str(changed_since))):
        return continue_ages(live.tables(spark, through=day), day)
    t = live.tables(spark, through=day, since=kept + dt.timedelta(days=1))
    return continue_ages(t, day, t.stock_ages, kept)


def _write_commit(spark: SparkSession, target: str, run_id: str, paths: dict[str, list[str]], now,
                  previous: Published | None, ticket: int = 0) -> bool:
    """Publish ``paths`` as the successor of ``previous``; ``False`` if another commit came first."""
    own = storage.ScratchDirs()
    claim = commits.claim_after(spark, target, previous.seq if previous else 0, lambda: _latest_seq(spark, target) or 0)
    if claim is None:
        return False
    own.claim(claim)
    try:
        # Number after every existing record, finished or not, so an abandoned record is never reused.
        seq = max([0, *_all_seqs(spark, target)]) + 1
        if previous is not None:
            storage.mark(spark, storage.join(target, "_applied", previous.run_id))
        rows = [(run_id, name, p, str(now), ticket) for name, p in paths.items()]
        record = spark.createDataFrame(rows, COMMIT_SCHEMA)
        if commits.overtaken(spark, claim):
            raise RefreshError("publishing took so long that another writer took over")
        record.coalesce(1).write.mode("errorifexists").json(storage.join(target, "_commits", f"seq={seq}"))
    except BaseException:
        if not is_committed(spark, target, run_id):
            storage.remove_own(spark, claim, own)
        raise
    return True


def _publish(spark: SparkSession, target: str, run_id: str, now, change: Callable[[Published], dict[str, list[str]] | None],
             ticket: int = 0) -> bool:
    """Publish what ``change`` makes of the live commit, again from the new one whenever another writer was faster.

    ``False`` if there is nothing to publish (``change`` returned ``None``).
    """
    while True:
        live = published(spark, target)
        paths = change(live or Published(0, "", {}))
        if paths is None:
            return False
        if _write_commit(spark, target, run_id, paths, now, live, max(ticket, live.ticket if live else 0)):
            return True


# The job ---------------------------------------------------------------------------------------------

@dataclass
class RefreshResult:
    run_id: str
    skipped: bool
    marks: DataFrame
    staged: dict[str, int]
    cutoffs: dict[str, object]


def refresh_all(spark: SparkSession, source: Source, target: str, run_date, now, run_id: str | None = None,
                overlap_days: int = 30, on_staged: Callable[[str], None] | None = None,
                key_collation: str | None = None, keep_balances: bool = False, keep_ages: bool = False) -> RefreshResult:
    """Refresh ``target`` from ``source``: validate, stage, audit, build versions, publish in one commit.

    A ``run_id`` already committed is skipped (the current marks are returned), which makes replays of
    the same extract idempotent. Without ``run_id`` a fresh one is used. Raises :class:`RefreshError`
    (publishing nothing) on a repeated master key, a NULL in a NOT NULL column or any failure.
    ``key_collation`` compares source master keys under a collation (such as ``UTF8_LCASE_RTRIM``).
    ``keep_balances`` starts keeping totals per month and ``keep_ages`` the state of all stock ages, on the last day
    that the next refresh won't change; later refreshes continue by themselves.

    Other writers may publish meanwhile: their changes stay. If a refresh that began later was published first, this
    one changes nothing more and counts as done.
    """
    check_overlap(overlap_days)
    if run_id is not None and is_committed(spark, target, run_id):
        pub = published(spark, target)
        return RefreshResult(run_id, True, pub.sync_log(spark), {}, {})
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"

    try:
        require_unique([("store_master", extract(source, "store_master"), "store_code"),
                        ("product_file", extract(source, "product_file"), "barcode")], key_collation)
    except IntegrityError as e:
        raise RefreshError(f"source masters rejected: {e}") from e

    ticket = commits.take_ticket(spark, target)
    prev = published(spark, target)
    prev_marks = prev.sync_log(spark) if prev is not None else None
    cut_rows = refresh_cutoffs(prev_marks, spark, overlap_days).collect()
    cutoffs = {r["table"]: r["cutoff"] for r in cut_rows}

    scratch = storage.ScratchDirs()
    attempt = scratch.new(storage.join(target, "runs", run_id), "attempt")
    staging = storage.join(attempt, "staging")
    scratch.claim(staging)
    try:
        counts = stage(spark, source, staging, cutoffs, on_staged)
        staged = Tables(spark, _table_paths(spark, staging))

        bad = constraint_violations(staged, ALL_TABLES).filter(F.col("violations") > 0).limit(1).collect()
        if bad:
            b = bad[0]
            raise RefreshError(f"{b['table_name']}.{b['column_name']} would get {b['violations']} NULL value(s)")

        for table in ALL_TABLES:
            # The audited extract belongs to the new version: move it out of staging rather than rewrite it.
            storage.rename_own(spark, storage.join(staging, table), storage.join(attempt, "data", table), scratch)
        new = _table_paths(spark, storage.join(attempt, "data"))
        count_rows = spark.createDataFrame(
            [(MARK_NAMES[f], counts[f]) for f in FACTS], "table_name string, rows_synced long"
        )
        built: dict[str, tuple[list[str] | None, list[str]]] = {}
        tries = itertools.count()
        since = min(cutoffs.values())

        def change(live: Published) -> dict[str, list[str]] | None:
            if live.ticket > ticket:
                return None
            data = storage.join(attempt, "data", f"try-{next(tries)}")

            def version(table: str) -> list[str]:
                previous = live.paths.get(table)
                if table not in built or built[table][0] != previous:  # first, or changed by another writer
                    out = storage.join(data, table)
                    built[table] = previous, fact_version(spark, table, previous, new[table], cutoffs[table], out)
                return built[table][1]

            paths = {**live.paths, **{m: new[m] for m in MASTERS}, **in_parallel(version, FACTS)}
            if keep_balances or BALANCES in paths:
                paths[BALANCES] = balance_version(spark, paths, since, storage.join(data, BALANCES))
            if keep_ages or AGES in paths:
                # The next refresh reads its source from run_date less the overlap on.
                state_date = _first_day(dt.date.fromisoformat(str(run_date)) - dt.timedelta(days=overlap_days)) - dt.timedelta(days=1)
                paths[AGES] = age_version(spark, paths, since, state_date, storage.join(data, AGES))
            marks_dir = storage.join(data, "marks")
            old_marks = live.sync_log(spark) if live.seq else None
            advance_marks(old_marks, count_rows, run_date, now).coalesce(1).write.parquet(marks_dir)
            return {**paths, "sync_log": [marks_dir]}

        done = _publish(spark, target, run_id, now, change, ticket)
    except BaseException:
        if not is_committed(spark, target, run_id):  # a finished commit record names this attempt's data
            storage.remove_own(spark, attempt, scratch)
        raise
    if done:
        storage.remove_own(spark, staging, scratch)
    else:
        storage.mark(spark, storage.join(target, "_applied", run_id))
        storage.remove_own(spark, attempt, scratch)
    return RefreshResult(run_id, not done, published(spark, target).sync_log(spark), counts, cutoffs)


# Other changes to a target ---------------------------------------------------------------------------

def republish(spark: SparkSession, target: str, build: Callable[[str, Published], dict[str, list[str]]], now) -> None:
    """Publish new versions of some tables in one commit; all other tables stay as they are.

    ``build`` gets a fresh folder and the live commit, and returns the new paths of the tables it changed; none,
    and nothing is published. It is called again if another writer commits first. Kept totals and ages follow
    from the first month of facts that changed.
    """
    run_id, scratch, tries = f"change-{uuid.uuid4().hex[:12]}", storage.ScratchDirs(), itertools.count()
    attempt = scratch.new(storage.join(target, "runs", run_id), "attempt")

    def change(live: Published) -> dict[str, list[str]] | None:
        data = storage.join(attempt, f"data-{next(tries)}")
        new = build(data, live)
        if not new:
            return None
        paths = {**live.paths, **new}
        months = {_month_of(p) or FLOOR for f in FACTS if f in new for p in set(new[f]) ^ set(live.paths.get(f, []))} - {NULL_MONTH}
        if months and BALANCES in paths:
            paths[BALANCES] = balance_version(spark, paths, min(months), storage.join(data, BALANCES))
        if months and paths.get(AGES):
            paths[AGES] = age_version(spark, paths, min(months), age_state_date(paths), storage.join(data, AGES))
        return paths

    try:
        if not _publish(spark, target, run_id, now, change):
            storage.remove_own(spark, attempt, scratch)
    except BaseException:
        if not is_committed(spark, target, run_id):
            storage.remove_own(spark, attempt, scratch)
        raise


def save_tables(spark: SparkSession, target: str, frames: dict[str, DataFrame], now) -> None:
    """Store whole tables in ``target``, together or not at all; for example the grant tables."""
    republish(spark, target, lambda data, live: _write_tables(spark, data, follow_users(live.tables(spark), frames)), now)


def _write_tables(spark: SparkSession, data: str, frames: dict[str, DataFrame]) -> dict[str, list[str]]:
    out = {}
    for name, df in frames.items():
        path = storage.join(data, name)
        if name in FACTS:
            out[name] = write_months(spark, df, path)
        else:
            df.write.parquet(path)
            out[name] = [path]
    return out


def follow_users(t: Tables, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``frames`` plus what must change with them: grants and admin entries go when their user goes.

    Only a target that stores ``users`` knows who exists. There, new grants and admin entries for anyone else raise
    :class:`stockroom.operators.access.GrantError`.
    """
    if "users" not in frames and "users" not in t.names:
        return frames
    users, out = frames.get("users", t.users if "users" in t.names else None), dict(frames)
    for name in (*GRANTS, "admin_users"):
        if name in frames:
            stray = frames[name].join(users, "user_id", "left_anti").limit(1).collect()
            if stray:
                raise access.GrantError(f"{name}: no such user {stray[0]['user_id']!r}")
        elif "users" in frames and name in t.names:
            out[name] = access.prune_grants(t[name], users)
    return out


def save_grants(spark: SparkSession, target: str, now, stores: DataFrame | None = None,
                categories: DataFrame | None = None, caller: str | None = None) -> None:
    """Apply changes of store and category grants to those stored in ``target``, all or nothing.

    An unknown store or category raises :class:`stockroom.operators.access.GrantError` and changes nothing.
    """
    def build(data: str, live: Published) -> dict[str, list[str]]:
        t, frames = live.tables(spark), {}
        if stores is not None:
            frames["user_store_access"] = access.set_store_grants(t, stores, caller)
        if categories is not None:
            frames["user_category_access"] = access.set_category_grants(t, categories, caller)
        return _write_tables(spark, data, follow_users(t, frames))

    republish(spark, target, build, now)


def stock_on(spark: SparkSession, target: str, as_of) -> DataFrame:
    """Balance per store and batch on a date, from kept month-end balances and that month's movements alone."""
    live = published(spark, target)
    if live is None or BALANCES not in live.paths:
        raise ValueError(f"{target} keeps no month-end balances; refresh it with keep_balances=True")
    return balance_from_months(live.tables(spark, through=as_of, since=as_of), as_of)


def store_reports_on(spark: SparkSession, target: str, dates: Iterable[dt.date], always_list=()) -> DataFrame:
    """The store report of several dates, from kept monthly totals (see :mod:`stockroom.operators.history`).

    Of the movements, only months are read that have not ended on a date; transfers apart.
    """
    live, dates = published(spark, target), sorted(set(dates))
    if live is None or BALANCES not in live.paths:
        raise ValueError(f"{target} keeps no monthly totals; refresh it with keep_balances=True")
    months = {_first_day(d) for d in dates if not history.is_month_end(d)}
    return history.store_reports(live.tables(spark, through=dates[-1]), dates, live.tables(spark, months=months), always_list)


def stock_ages_on(spark: SparkSession, target: str, as_of) -> DataFrame:
    """Days in stock of every batch that was ever in stock, and of its item, on a date.

    With kept ages (``keep_ages``), only movements after their date are read.
    """
    live = published(spark, target)
    return _ages(spark, live, as_of).filter("first_stock_date is not null").drop("state_date", "balance")


def restore(spark: SparkSession, target: str, seq: int, now) -> None:
    """Put the refreshed tables and their marks back to what commit ``seq`` held, in one commit.

    Grants and other tables stay as they are. The next refresh reads its source from the restored marks on.
    """
    if not storage.exists(spark, storage.join(target, "_commits", f"seq={seq}", "_SUCCESS")):
        raise ValueError(f"{target} has no commit {seq}")
    old = _read_commit(spark, target, seq)
    refreshed = {name: old.paths[name] for name in (*ALL_TABLES, "sync_log", BALANCES, AGES) if name in old.paths}

    def change(live: Published) -> dict[str, list[str]]:
        rest = {n: p for n, p in live.paths.items() if n not in (*ALL_TABLES, "sync_log", BALANCES, AGES)}
        return rest | refreshed

    # A refresh that is under way read its cutoffs from the faulty marks: a new ticket makes it step back.
    _publish(spark, target, f"restore-{uuid.uuid4().hex[:12]}", now, change, commits.take_ticket(spark, target))


def unused_folders(spark: SparkSession, target: str, keep: int = 2) -> list[str]:
    """Data folders that none of the newest ``keep`` commits uses, leftovers of failed runs included.

    Nothing is deleted here. Call it while no refresh is running; what it lists can then be removed without
    harm to the kept commits.
    """
    if keep < 1:
        raise ValueError("at least the live commit must be kept")
    done = [n for n in sorted(_all_seqs(spark, target), reverse=True)
            if storage.exists(spark, storage.join(target, "_commits", f"seq={n}", "_SUCCESS"))][:keep]
    used = {storage.qualified(spark, p) for n in done for ps in _read_commit(spark, target, n).paths.values() for p in ps}
    above = {p.rsplit("/", depth)[0] for p in used for depth in range(1, p.count("/"))}
    unused, left = [], storage.list_dirs(spark, storage.join(target, "runs"))
    while left:
        path = left.pop()
        if path in above:
            left += storage.list_dirs(spark, path)
        elif path not in used:
            unused.append(path)
    return sorted(unused)


def table_counts(spark: SparkSession, target: str) -> DataFrame:
    """``table_name, row_count`` of every published table (``product_stock`` has one row per batch)."""
    tables = read_published(spark, target)
    out = None
    for name in ALL_TABLES:
        part = tables[name].groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
