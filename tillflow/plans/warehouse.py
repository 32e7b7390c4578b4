"""The warehouse folder and the load that moves delivered files into it.

Layout under ``root`` (every table is plain Parquet)::

    ledger/batch_id=N/phase=start|final   ledger status events of run N
    files/batch_id=N                      the files run N attempted and why
    staging/batch_id=N                    data lines of run N with their place in the
                                          file and each line's validation result
    quarantine/batch_id=N                 rejected lines of run N
    run_counts/batch_id=N                 per-file counts of run N
    files_status/batch_id=N               each attempted file's outcome in run N
    fact/batch_id=N/change=C/business_date=D
                                          for the days D that run N changed, the sales it
                                          ADDED and REMOVED, and for those that it wrote
                                          whole also the sales it KEPT
    winners, ids, gone/batch_id=N         bitmaps by which run N picked lines and stored sales
    withdrawn/batch_id=N                  files that run N took back
    commits/batch_id=N                    one row, written last, which names those days

A run writes ``PROCESSING`` events first, then all outputs, then its final
``SUCCESS``/``FAILED`` events, and last its commit row. Readers take only
committed runs (start events excepted, which show files in progress), so
a run stopped at any point leaves nothing visible but those start events;
the next run reuses its number, overwrites its leftovers and retries its
files. There is one writer at a time.

A day of the fact table is what the last run that wrote it whole and all later
runs left there, less what these removed. So a few late sales do not rewrite
the days they belong to. Days are written whole once so many removed sales have
gathered that readers could not skip them by a small list, or once many runs
have added to a day. A run finds the day of a stored sale by reading the ids
and times of the fact table.

The state a warehouse starts from (ledger, fact, quarantine, run counts)
may be given as DataFrames; the folder then only holds what runs add.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tillflow.operators import counts, dedup, files, quality, staging
from tillflow.operators.number_sets import hashed, mark_members, number_sets
from tillflow.sources.tables import empty, read_or_empty, table_exists
from tillflow.schemas import (
    BASE_DATE,
    COMMITS,
    FACT_CHANGES,
    FACT_COLUMNS,
    FAILED,
    FEED_REGISTRY,
    FILE_LEDGER,
    MAX_ERROR_LENGTH,
    PROCESSING,
    QUARANTINE,
    RUN_COUNTS,
    SALES_FACT,
    SALES_DESCRIPTION,
    SALES_HEADER,
    SALES_PATTERN,
    STAGED_LINES,
    SUCCESS,
    WITHDRAWN,
)

# Steps after which a run can be told to stop, in the order they happen.
STEPS = ("start", "staging", "quarantine", "fact", "run_counts", "final", "commit")


# What staging keeps of each data line.
CHECKED_COLUMNS = (
    "source_file", "file_line", "raw_line", "arrival", "ts", "quantity", "price", "business_date", "is_late", "error_reason",
)
# Ids of replaced sales are sent to every task up to this number.
BROADCAST_IDS = 500_000
# A day is written whole when this many runs have left sales there.
DAY_RUNS = 32
# Stored sales are first told apart by a bitmap of a load's ids if there are this many times as many, and up to so many ids.
RARE, SET_IDS = 2, 16_000_000
# A run may write this many files of sales, or more if they hold this many rows on average.
FEW_FILES, FILE_ROWS = 1_000, 20_000


class LoadStopped(RuntimeError):
    """Raised when a run is told to stop after a step (to exercise recovery)."""


def default_registry(spark: SparkSession) -> DataFrame:
    """The registry with only the daily sales feed."""
    return spark.createDataFrame(
        [(SALES_PATTERN, SALES_HEADER, SALES_DESCRIPTION)], FEED_REGISTRY
    )


@dataclass
class BaseState:
    """Tables a warehouse starts from; any may be None (empty)."""

    ledger: DataFrame | None = None
    fact: DataFrame | None = None
    quarantine: DataFrame | None = None
    run_counts: DataFrame | None = None
    registry: DataFrame | None = None


@dataclass
class ChangedDays:
    """The business dates that a run changed, and those of them that it wrote whole.

    ``removed`` counts the removed sales that readers of the other days have to skip.
    """

    days: list[_dt.date] = field(default_factory=list)
    whole: list[_dt.date] = field(default_factory=list)
    removed: int = 0


class Warehouse:
    """A warehouse folder plus the base state it started from."""

    def __init__(self, spark: SparkSession, root: str, base: BaseState | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base or BaseState()
        self._commits: list[Row] | None = None

    # ---- paths and commits ------------------------------------------------

    def path(self, table: str, batch: int | None = None) -> str:
        p = f"{self.root}/{table}"
        return p if batch is None else f"{p}/batch_id={batch}"

    def _read_batches(self, table: str, schema, batches: list[int]) -> DataFrame:
        if "batch_id" not in schema.fieldNames():
            schema = StructType([*schema.fields, StructField("batch_id", IntegerType())])
        if not batches:
            return empty(self.spark, schema)
        paths = [self.path(table, b) for b in batches]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(*paths)
        )

    def _committed_rows(self) -> list[Row]:
        """The commit row of every finished run, in order.

        Read once and remembered; this warehouse object writes the only new
        commits (one writer at a time), and updates the list when it does.
        """
        if self._commits is None:
            rows = read_or_empty(self.spark, self.path("commits"), COMMITS).collect()
            self._commits = sorted(rows, key=lambda r: r.batch_id)
        return self._commits

    def commits(self) -> list[tuple[int, int]]:
        """(batch id, fact version) of every committed run, in batch order."""
        return [(r.batch_id, r.fact_version) for r in self._committed_rows()]

    def committed(self) -> list[int]:
        return [b for b, _ in self.commits()]

    def processed(self) -> list[int]:
        """Committed runs that processed lines (wrote quarantine, facts, counts)."""
        return [b for b, v in self.commits() if v == b]

    def next_batch(self) -> int:
        """The number of the next run: one above every run that committed or only started."""
        schema = StructType.fromDDL("phase string, batch_id int")
        started = read_or_empty(self.spark, self.path("ledger"), schema).agg(F.max("batch_id")).first()[0]
        return max([started or 0, *self.committed()]) + 1

    def write(self, df: DataFrame, table: str, batch: int, partition_by=None) -> None:
        """Write one run's part of a table (replacing leftovers of a stopped run)."""
        self.spark.sparkContext.setJobDescription(f"run {batch}: write {table}")
        w = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(table, batch))

    # ---- current tables ----------------------------------------------------

    def registry(self) -> DataFrame:
        """The feeds that loads take: those the warehouse started with and those registered since."""
        stored = read_or_empty(self.spark, self.path("feed_registry"), FEED_REGISTRY)
        if self.base.registry is not None:
            return self.base.registry.select(*FEED_REGISTRY.fieldNames()).unionByName(stored)
        return default_registry(self.spark) if stored.isEmpty() else stored

    def register(self, feeds: DataFrame) -> None:
        """Store further feeds (``pattern, expected_cols, description``) for all later loads.

        A pattern that is registered already stays as it is.
        """
        self.setup()
        known = self.registry()
        new = files.register_feeds(known, feeds).join(known.select("pattern"), "pattern", "left_anti")
        new.select(*FEED_REGISTRY.fieldNames()).coalesce(1).write.mode("append").parquet(self.path("feed_registry"))

    def setup(self) -> None:
        """Create the tables that loads fill where they are missing; safe to repeat."""
        feeds = empty(self.spark, FEED_REGISTRY) if self.base.registry is not None else default_registry(self.spark)
        tables = {"feed_registry": feeds, "ledger/batch_id=0/phase=final": empty(self.spark, FILE_LEDGER)} | {
            f"{name}/batch_id=0": empty(self.spark, schema) for name, schema in {
                "staging": STAGED_LINES, "fact": SALES_FACT, "quarantine": QUARANTINE, "run_counts": RUN_COUNTS,
            }.items()
        }
        for name, rows in tables.items():
            if not table_exists(self.spark, self.path(name)):
                rows.coalesce(1).write.parquet(self.path(name))

    def fact_days(self) -> dict[_dt.date, int]:
        """Each business date that loads have written, with the run that wrote it last."""
        return {day: runs[-1] for day, runs in self.day_runs().items()}

    def day_runs(self) -> dict[_dt.date, list[int]]:
        """The runs whose folders make up each written business date; 0 stands for the table the warehouse started with."""
        runs: dict[_dt.date, list[int]] = {}
        for r in self._committed_rows():
            whole = set((r.days if r.whole is None else r.whole) or ())
            for day in r.days or ():
                runs[day] = [r.batch_id] if day in whole else [*runs.get(day, [0]), r.batch_id]
        return runs

    def removed_sales(self) -> int:
        """How many removed sales readers of the fact table skip, at most."""
        return max([r.removed or 0 for r in self._committed_rows() if r.days][-1:], default=0)

    def fact(self, days: list[_dt.date] | None = None) -> DataFrame:
        """The fact table as of the last committed run, or only its sales of some business dates."""
        stored = self.fact_rows(days).where("change != 'REMOVED'")
        if self.removed_sales():
            # A sale that comes back after its removal was added by the same run or a later one.
            gone = self.removals(days).select(F.col("transaction_id").alias("_gone"), F.col("batch_id").alias("_until"))
            stored = stored.join(F.broadcast(gone), F.expr("transaction_id = _gone AND batch_id < _until"), "left_anti")
        return stored.select(*FACT_COLUMNS)

    def removals(self, days: list[_dt.date] | None = None) -> DataFrame:
        """The removed sales that older folders still hold: those of runs that did not write the day whole."""
        later = {day: runs[1:] for day, runs in self.day_runs().items() if days is None or day in days}
        runs = sorted({run for own in later.values() for run in own})
        return self._read_batches("fact", FACT_CHANGES, runs).where("change = 'REMOVED'").where(_in_folders(later))

    def fact_rows(self, days: list[_dt.date] | None = None) -> DataFrame:
        """The stored rows that make up the fact table or some of its days, removed sales and removals included."""
        written, wanted = self.day_runs(), None if days is None else set(days)
        runs_of = {day: runs for day, runs in written.items() if wanted is None or day in wanted}
        of_run = {run for runs in runs_of.values() for run in runs if run}
        # Only the folders that count are read.
        table = self._read_batches("fact", FACT_CHANGES, sorted(of_run)).where(_in_folders(runs_of))
        table = table.select(*FACT_CHANGES.fieldNames())
        if self.base.fact is None:
            return table
        stored = self.base.fact.select(*FACT_COLUMNS, F.lit("KEPT").alias("change"), F.lit(0).alias("batch_id"))
        if days is not None:
            stored = stored.where(F.col("business_date").isin(days))
        replaced = [day for day, runs in written.items() if runs[0] != 0]
        if replaced:
            stored = stored.where(~F.col("business_date").isin(replaced))
        return stored.unionByName(table) if of_run else stored

    def fact_changes(self, after: int = 0) -> DataFrame:
        """Rows that committed runs with a number above ``after`` removed from and added to the fact table.

        Adds ``change`` (``REMOVED`` or ``ADDED``), ``batch_id`` and
        ``run_started_at``. Applied run by run, removals first, they rebuild it.
        """
        runs = [b for b in self.processed() if b > after]
        changes = self._read_batches("fact", FACT_CHANGES, runs).where("change != 'KEPT'").select(
            *FACT_COLUMNS, "change", "batch_id"
        )
        # Read run by run: Spark takes two reads of one folder for the same, even if the second finds more runs.
        started = self._read_batches("commits", COMMITS, runs).select(
            "batch_id", F.col("committed_at").alias("run_started_at")
        )
        return changes.join(started, "batch_id")

    def quarantine(self) -> DataFrame:
        new = self._not_withdrawn(self._read_batches("quarantine", QUARANTINE, self.processed()))
        new = new.select(*QUARANTINE.fieldNames())
        return new if self.base.quarantine is None else self.base.quarantine.unionByName(new)

    def run_counts(self) -> DataFrame:
        new = self._not_withdrawn(self._read_batches("run_counts", RUN_COUNTS, self.processed()))
        new = new.select(*RUN_COUNTS.fieldNames())
        return new if self.base.run_counts is None else self.base.run_counts.unionByName(new)

    def _not_withdrawn(self, rows: DataFrame) -> DataFrame:
        """Rows of files that were not taken back after the run that wrote them."""
        taken = read_or_empty(self.spark, self.path("withdrawn"), WITHDRAWN).where(F.col("batch_id").isin(self.processed()))
        last = taken.groupBy("source_file").agg(F.max("batch_id").alias("_until"))
        return rows.join(last, "source_file", "left").where("_until IS NULL OR batch_id > _until")

    def run_counts_of(self, batch: int | None) -> DataFrame:
        """The run-count rows committed run ``batch`` appended (none for other runs)."""
        if batch is None or batch not in self.processed():
            return empty(self.spark, RUN_COUNTS)
        try:
            return self.spark.read.schema(RUN_COUNTS).parquet(self.path("run_counts", batch))
        except AnalysisException:
            return empty(self.spark, RUN_COUNTS)

    def staged(self, batch: int) -> DataFrame:
        """The checked data lines that run ``batch`` staged, with their ``file_line``."""
        return quality.split_lines(self.spark.read.parquet(self.path("staging", batch)))

    def successful_loads(self) -> DataFrame:
        """``source_file`` and ``batch_id`` of every load of a file that succeeded."""
        schema = StructType.fromDDL("file_path string, ok boolean, batch_id int")
        return self._read_batches("files_status", schema, self.committed()).where("ok").select(
            F.col("file_path").alias("source_file"), "batch_id"
        )

    def loaded_lines(self, last_only: bool = False) -> DataFrame:
        """The checked data lines of all successful loads, with their ``batch_id``, or of each file's last one."""
        loads = self.successful_loads()
        if last_only:
            loads = loads.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
        runs = self.processed()
        if not runs:
            return quality.check_lines(empty(self.spark, STAGED_LINES)).withColumn("batch_id", F.lit(0))
        paths = [self.path("staging", b) for b in runs]
        lines = quality.split_lines(self.spark.read.option("basePath", self.path("staging")).parquet(*paths))
        return lines.join(loads, ["source_file", "batch_id"], "left_semi").withColumn("line_no", F.col("file_line"))

    def staged_lines(self) -> DataFrame:
        """Each file's staged lines from the last committed run that staged it, be it without lines."""
        batches = self.committed()
        if not batches:
            return empty(self.spark, STAGED_LINES)
        schema = StructType.fromDDL("source_file string, file_line int, raw_line string, batch_id int")
        staged = self._read_batches("staging", schema, batches)
        files_schema = StructType.fromDDL("file_path string, header_ok boolean, batch_id int")
        latest = (
            self._read_batches("files_status", files_schema, batches).where("header_ok")
            .groupBy(F.col("file_path").alias("source_file")).agg(F.max("batch_id").alias("batch_id"))
        )
        return staging.number_placed_lines(staged.join(latest, ["source_file", "batch_id"], "left_semi")).select(
            *STAGED_LINES.fieldNames()
        )

    def ledger_events(self) -> DataFrame:
        """Base rows and status events, with their order (batch, phase)."""
        committed = self.committed()
        try:
            ev = self.spark.read.schema(FILE_LEDGER).parquet(self.path("ledger"))
            ev = ev.filter(
                (F.col("phase") == "start") | F.col("batch_id").isin(committed)
            ).select(
                *FILE_LEDGER.fieldNames(),
                F.col("batch_id").cast("long").alias("batch_id"),
                F.when(F.col("phase") == "start", 1).otherwise(2).alias("phase"),
            )
        except AnalysisException:
            ev = None
        base = self.base.ledger
        if base is not None:
            base = base.select(
                *FILE_LEDGER.fieldNames(), F.lit(0).cast("long").alias("batch_id"), F.lit(0).alias("phase")
            )
        if ev is None:
            return base if base is not None else empty(self.spark, FILE_LEDGER).select(
                "*", F.lit(0).cast("long").alias("batch_id"), F.lit(0).alias("phase")
            )
        return ev if base is None else base.unionByName(ev)

    def ledger(self) -> DataFrame:
        """One current row per file path: latest status, first start time kept."""
        ev = self.ledger_events()
        order = F.struct("batch_id", "phase", F.coalesce("ingested_at", "started_at"))
        current = F.max_by(
            F.struct("file_name", "file_size", "row_count", "status", "error_message", "ingested_at"),
            order,
        )
        first = F.min_by("started_at", order)
        return ev.groupBy("file_path").agg(current.alias("c"), first.alias("started_at")).select(
            "file_path",
            "c.file_name",
            "c.file_size",
            "c.row_count",
            "c.status",
            "c.error_message",
            "started_at",
            "c.ingested_at",
        )


def _in_folders(runs_of: dict[_dt.date, list[int]]) -> Column:
    """Whether a stored row lies in the folder of one of its day's runs, told by columns that come from folder names."""
    days: dict[int, list[_dt.date]] = {}
    for day, runs in runs_of.items():
        for run in runs:
            days.setdefault(run, []).append(day)
    held = [(F.col("batch_id") == run) & F.col("business_date").isin(own) for run, own in days.items()]
    return reduce(Column.__or__, held, F.lit(False))


@dataclass
class LoadResult:
    """What one run did: its batch number and every delivered file's outcome."""

    batch_id: int | None
    outcomes: DataFrame


def _ledger_events(attempt: DataFrame, run_time: _dt.datetime, final: bool) -> DataFrame:
    ts = F.lit(run_time).cast("timestamp")
    if not final:
        status, rows, err = F.lit(PROCESSING), F.lit(0).cast("long"), F.lit(None).cast("string")
    else:
        status = F.when(F.col("ok"), F.lit(SUCCESS)).otherwise(F.lit(FAILED))
        rows = F.when(F.col("ok"), F.col("data_lines")).otherwise(F.lit(0)).cast("long")
        err = F.when(~F.col("ok"), F.substring("failure", 1, MAX_ERROR_LENGTH))
    return attempt.select(
        "file_path", "file_name", "file_size",
        rows.alias("row_count"), status.alias("status"), err.alias("error_message"),
        ts.alias("started_at"), ts.alias("ingested_at"),
    )


def _header_failure() -> Column:
    """Names the first column at which a file's header departs from its feed's."""
    pairs = F.zip_with("got", "expected_columns", lambda got, want: F.struct(got.alias("got"), want.alias("want")))
    same = F.size(F.filter(pairs, lambda p: p["got"].eqNullSafe(p["want"])))
    first = F.element_at(F.filter(F.transform(pairs, lambda p, i: F.struct((i + 1).alias("at"), p.alias("p"))),
                                  lambda x: ~x["p"]["got"].eqNullSafe(x["p"]["want"])), 1)
    name = lambda c: F.coalesce(F.concat(F.lit("'"), c, F.lit("'")), F.lit("nothing"))
    return F.when(same < F.size(pairs), F.concat(
        F.lit("header column "), first["at"].cast("string"), F.lit(" is "), name(first["p"]["got"]),
        F.lit(" where the feed has "), name(first["p"]["want"]),
    ))


def outcomes_of(
    feed_files: DataFrame, routed: DataFrame, attempted: DataFrame | None
) -> DataFrame:
    """Every delivered file's outcome in one run.

    ``NOT_LISTED``, ``UNKNOWN_FEED``, ``SKIPPED_LOADED``, ``FAILED`` or
    ``LOADED``, with the data-line count of loaded files.
    """
    r = routed.select("file_path", F.lit(True).alias("_listed"), F.col("pattern").isNotNull().alias("_known"))
    out = feed_files.select("file_path").join(r, "file_path", "left")
    if attempted is not None:
        a = attempted.select("file_path", F.lit(True).alias("_tried"), "ok", "data_lines")
        out = out.join(a, "file_path", "left")
    else:
        out = out.select("*", F.lit(None).cast("boolean").alias("_tried"),
                         F.lit(None).cast("boolean").alias("ok"), F.lit(None).cast("long").alias("data_lines"))
    outcome = (
        F.when(F.col("_listed").isNull(), F.lit("NOT_LISTED"))
        .when(~F.col("_known"), F.lit("UNKNOWN_FEED"))
        .when(F.col("_tried").isNull(), F.lit("SKIPPED_LOADED"))
        .when(~F.col("ok"), F.lit("FAILED"))
        .otherwise(F.lit("LOADED"))
    )
    lines = F.when(outcome == "LOADED", F.coalesce("data_lines", F.lit(0))).otherwise(F.lit(0))
    return out.select("file_path", outcome.alias("outcome"), lines.cast("long").alias("data_lines"))


def stage_and_check(feed_lines: DataFrame, files_to_stage: DataFrame) -> DataFrame:
    """The data lines of ``files_to_stage`` with each line's validation result, to be written to staging.

    ``files_to_stage`` holds ``file_path, width_expected, file_date, arrival``.
    Staging keeps the typed columns and the reason, so later steps do not parse
    every line again. The text fields are not stored beside the line that holds
    them: it is split again where they are needed.
    """
    return quality.check_lines(
        staging.place_data_lines(feed_lines, files_to_stage, carry=("width_expected", "file_date", "arrival"))
    ).select(*CHECKED_COLUMNS)


def process_staged(
    wh: Warehouse,
    batch: int,
    checked: DataFrame,
    ok_files: DataFrame,
    run_time: _dt.datetime,
    step=lambda name: None,
) -> tuple[int, ChangedDays]:
    """Quarantine, deduplicate, merge and count the checked staged lines of ``ok_files``.

    ``checked`` is staging in checked form (see ``stage_and_check``);
    ``ok_files`` holds the ``file_path`` of the files whose lines count.
    Writes run ``batch``'s quarantine rows, the days of the fact table that it
    changes and its run counts. Returns the number of the last run that
    processed lines (an earlier one when no file has lines to load) and those days.
    """
    previous = wh.commits()
    version = previous[-1][1] if previous else 0
    if ok_files.isEmpty():
        return version, ChangedDays()
    paths = ok_files.select(F.col("file_path").alias("source_file"))
    lines = checked.join(paths, "source_file", "left_semi")
    valid_line = F.col("error_reason").isNull()
    # Lines of a file win by their order, which their places give as well as their numbers.
    valid = quality.normalize_valid_rows(lines.withColumn("line_no", F.col("file_line")), keep=("arrival",), valid=valid_line)
    rejected = staging.number_placed_lines(lines.select("source_file", "file_line", "raw_line", "error_reason"), ~valid_line)
    sales, repeats = dedup.count_and_repeats(valid)
    run_rows = counts.run_count_rows(counts.file_counts(lines, ok_files, sales), run_time)
    # The three outputs read the same staged lines and none is visible
    # before the commit, so their jobs run side by side.
    days, *_ = run_side_by_side(
        lambda: merge_changed_days(wh, batch, valid, run_time, sales, repeats, F.col("arrival")),
        lambda: wh.write(quality.quarantine_rows(rejected, run_time, valid=valid_line), "quarantine", batch),
        lambda: wh.write(run_rows, "run_counts", batch),
    )
    for table in ("quarantine", "fact", "run_counts"):
        step(table)
    return batch, days


def run_side_by_side(*jobs: Callable) -> list:
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]


def merge_changed_days(
    wh: Warehouse, batch: int, valid: DataFrame, run_time: _dt.datetime, sales: int, repeats: bool, arrival: Column | None = None
) -> ChangedDays:
    """Merge valid lines into the fact table, newer wins, and write what changes; returns the days it changed.

    Only ids, times and places of lines are moved to find the newest line of
    each id. A bitmap of their places then picks the whole lines where they
    lie. Stored sales are found on any day by their id; those of other days
    are neither read in full nor written. ``sales`` and ``repeats`` tell of
    ``valid`` what ``dedup.count_and_repeats`` does.
    """
    parts = 1 + sales // dedup.PART_ROWS
    many = parts > int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    latest = dedup.latest_per_transaction(valid, arrival, repeats, ("timestamp", "source_file"), parts if many else None)
    stored = wh.fact().select("transaction_id", F.col("timestamp").alias("stored_at"), F.col("business_date").alias("stored_day"))
    if sales <= SET_IDS and wh.fact_rows().count() > RARE * sales:
        stored = maybe_among(wh, batch, stored, valid, sales, "ids").where("member").drop("member")
    won = latest.join(stored, "transaction_id", "left").where("stored_at IS NULL OR timestamp > stored_at").select(
        "source_file", "line_no", F.when(F.col("stored_at").isNotNull(), F.struct("transaction_id", "stored_day")).alias("old")
    )
    wh.write(number_sets(won, "line_no", ("source_file",), replaced=F.collect_list("old")), "winners", batch)
    winners = wh.spark.read.parquet(wh.path("winners", batch))
    added = mark_members(valid, F.col("line_no"), winners, ("source_file",)).where("member").withColumn(
        "processed_at", F.lit(run_time).cast("timestamp")
    )
    return write_changed_days(wh, batch, added.select(*FACT_COLUMNS), winners.select(F.inline("replaced")))


def maybe_among(wh: Warehouse, batch: int, rows: DataFrame, others: DataFrame, ids: int, name: str) -> DataFrame:
    """Mark as ``member`` all ``rows`` whose id is one of the ``ids`` ids of ``others``, and a few more."""
    wh.write(number_sets(others.select(hashed("transaction_id", ids).alias("number")), "number"), name, batch)
    return mark_members(rows, hashed("transaction_id", ids), wh.spark.read.parquet(wh.path(name, batch)))


def write_changed_days(wh: Warehouse, batch: int, added: DataFrame, gone: DataFrame) -> ChangedDays:
    """Write what changes when some sales come and others go; returns the days it changed.

    ``added`` holds whole sales, ``gone`` the ids of the sales that go and the
    ``stored_day`` of each. Sales that stay are written again only on days that
    are due to be written whole.
    """
    folders = ["change", "business_date"]
    wh.write(laid_out_by_day(added).withColumn("change", F.lit("ADDED")), "fact", batch, folders)
    added = wh.spark.read.schema(FACT_CHANGES).parquet(wh.path("fact", batch))
    changed = added.select("business_date", F.lit(False).alias("less")).union(gone.select("stored_day", F.lit(True))).distinct().collect()
    days, fewer = {r[0] for r in changed}, {r[0] for r in changed if r.less}
    ids = gone.select("transaction_id").distinct().withColumn("gone", F.lit(True))
    count, runs = ids.count() if fewer else 0, wh.day_runs()
    removed = wh.removed_sales() + count
    whole = {day for day in days if len(runs.get(day, ())) >= DAY_RUNS}
    if removed > BROADCAST_IDS:
        # Write whole the days with the most removals, so that a while passes until it is due again.
        whole |= fewer if count > BROADCAST_IDS else set()
        gathered = wh.removals().select("business_date").union(gone.select("stored_day")).groupBy("business_date").count().collect()
        left = sorted((r for r in gathered if r.business_date not in whole), key=lambda r: r["count"])
        removed = sum(r["count"] for r in left)
        while removed > BROADCAST_IDS // 2:
            heaviest = left.pop()
            whole.add(heaviest.business_date)
            removed -= heaviest["count"]
    if not fewer and not whole:
        return ChangedDays(list(days), [], removed)
    before = wh.fact(list(whole | fewer))
    change = F.when(F.col("gone"), "REMOVED").otherwise("KEPT").alias("change")
    if count <= BROADCAST_IDS:
        before = before.join(F.broadcast(ids), "transaction_id", "left")
        if not whole >= fewer:
            before = before.where(F.col("gone") | F.col("business_date").isin(list(whole)))
        before = before.select(*FACT_COLUMNS, change)
    else:
        # Only sales that may go are moved to the ids that do.
        marked = maybe_among(wh, batch, before, ids, count, "gone")
        before = marked.where("NOT member").select(*FACT_COLUMNS, F.lit("KEPT").alias("change")).unionByName(
            marked.where("member").join(ids, "transaction_id", "left").select(*FACT_COLUMNS, change)
        )
    # Stored sales already lie by day.
    before.write.mode("append").option("compression", "zstd").partitionBy(folders).parquet(wh.path("fact", batch))
    return ChangedDays(list(days | whole), list(whole), removed)


def withdraw(wh: Warehouse, sources: DataFrame, run_time: _dt.datetime) -> int:
    """Take back files (``source_file``) as if they had never been loaded; returns the run's number.

    Each of their sales gives way to the best one that another loaded file
    holds for its id, or goes. The files' quarantine and run-count rows are no
    longer shown. Sales that the warehouse started with are not brought back,
    since their files' lines were never staged here.
    """
    batch = wh.next_batch()
    wh.write(sources.select("source_file").distinct(), "withdrawn", batch)
    sources = wh.spark.read.parquet(wh.path("withdrawn", batch))
    gone = wh.fact().join(sources, "source_file", "left_semi").select("transaction_id", F.col("business_date").alias("stored_day"))
    staged = wh.loaded_lines()
    lines = staged.join(sources, "source_file", "left_anti")
    others = quality.normalize_valid_rows(lines, valid=F.col("error_reason").isNull())
    # Only lines that may hold an id of theirs are moved to them.
    others = maybe_among(wh, batch, others, gone, gone.count(), "ids").where("member").join(gone, "transaction_id", "left_semi")
    restored = dedup.latest_per_transaction(others).withColumn("processed_at", F.lit(run_time).cast("timestamp"))
    days = write_changed_days(wh, batch, restored.select(*FACT_COLUMNS), gone)
    nothing = {
        "quarantine": empty(wh.spark, QUARANTINE), "run_counts": empty(wh.spark, RUN_COUNTS),
        "staging": staged.select(*CHECKED_COLUMNS).limit(0),
        "files_status": empty(wh.spark, StructType.fromDDL("file_path string, header_ok boolean, ok boolean")),
    }
    run_side_by_side(*(lambda table=table, rows=rows: wh.write(rows, table, batch) for table, rows in nothing.items()))
    commit(wh, batch, batch, run_time, days)
    return batch


def laid_out_by_day(sales: DataFrame) -> DataFrame:
    """Sort sales for a date-partitioned write, where they lie if that makes few files.

    Lines of a delivered file mostly share a date, so most tasks hold few dates.
    """
    pieces = sales.groupBy(F.spark_partition_id().alias("task"), "business_date").count().agg(F.count("count"), F.sum("count"))
    files_made, rows = pieces.first()
    if files_made > max(FEW_FILES, (rows or 0) // FILE_ROWS):
        return clustered_by_day(sales)
    return sales.sortWithinPartitions("business_date", "store_id")


def clustered_by_day(fact: DataFrame) -> DataFrame:
    """Lay fact rows out by business date, then store, for a date-partitioned write.

    Rows of a date go to one task, so that each date has few files, unless the
    date is so heavy that Spark splits it. Sorting within tasks makes every file
    sorted by store for pruning.
    """
    return fact.hint("rebalance", "business_date").sortWithinPartitions("business_date", "store_id")


def commit(
    wh: Warehouse, batch: int, fact_version: int, run_time: _dt.datetime, changed: ChangedDays = ChangedDays()
) -> None:
    """Make run ``batch`` and the days it ``changed`` visible: one row, written after everything else."""
    days, whole = (F.array(*[F.lit(day) for day in some]) for some in (changed.days, changed.whole))
    values = [F.lit(fact_version), F.lit(run_time), days, whole, F.lit(changed.removed)]
    row = wh.spark.range(1).select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, COMMITS.fields)])
    row.coalesce(1).write.mode("overwrite").parquet(wh.path("commits", batch))
    wh._commits = None


def load(
    wh: Warehouse,
    feed_files: DataFrame,
    feed_lines: DataFrame | Callable[[DataFrame], DataFrame],
    run_time: _dt.datetime,
    *,
    only: DataFrame | None = None,
    arrival: DataFrame | None = None,
    base_date: _dt.date = BASE_DATE,
    stop_after: str | None = None,
) -> LoadResult:
    """Run one load of the delivered files into the warehouse.

    ``feed_files`` lists delivered files (``file_path, file_name,
    file_size``) and ``feed_lines`` holds their physical lines
    (``file_path, line_no, raw_line``), or is a function that reads the
    lines of the files it is given. ``only`` restricts the run to some
    file paths; ``arrival`` (``file_path, arrival``) ranks files when ties on
    event time must follow arrival order rather than file name.
    ``stop_after`` names a step of ``STEPS`` after which to stop.
    """
    spark = wh.spark
    batch = wh.next_batch()

    def step(name: str) -> None:
        if stop_after == name:
            raise LoadStopped(f"stopped after {name} in run {batch}")

    ff = feed_files.select("file_path", "file_name", "file_size")
    listed = files.list_feed_files(ff)
    routed = files.route_files(listed, wh.registry())
    pending = files.skip_loaded_files(routed, wh.ledger())
    if only is not None:
        pending = pending.join(only.select("file_path"), "file_path", "left_semi")
    if callable(feed_lines):
        # Read only the lines of files this run will attempt.
        feed_lines = feed_lines(pending)
    checked_files = files.check_headers(
        pending.select("file_path", "file_name", "file_size", "pattern", "expected_columns", "width"),
        feed_lines,
    )
    rank = F.lit(0).cast("long")
    if arrival is not None:
        checked_files = checked_files.join(arrival.select("file_path", "arrival"), "file_path", "left")
        rank = F.coalesce(F.col("arrival").cast("long"), F.lit(0).cast("long"))
    attempt = files.with_file_date(
        checked_files.select(
            "file_path", "file_name", "file_size", "expected_columns", "got", "header_ok",
            F.col("width").alias("width_expected"), rank.alias("arrival"),
        ),
        base_date=base_date,
    )
    # The per-file plan of this run is small; writing it fixes it for every
    # later step and cuts the lineage back to the listing.
    wh.write(attempt, "files", batch)
    attempt = spark.read.parquet(wh.path("files", batch))
    if attempt.isEmpty():
        return LoadResult(None, outcomes_of(feed_files, routed, None))

    _ledger_events(attempt, run_time, final=False).write.mode("overwrite").parquet(
        f"{wh.path('ledger', batch)}/phase=start"
    )
    step("start")

    wh.write(stage_and_check(feed_lines, attempt.filter("header_ok")), "staging", batch)
    staged = wh.staged(batch)
    step("staging")

    totals = staging.file_line_totals(staged)
    status = attempt.join(totals, attempt.file_path == totals.source_file, "left").select(
        *attempt.columns,
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        (F.col("header_ok") & (F.coalesce("bad_text", F.lit(0)) == 0)).alias("ok"),
    )
    status = status.withColumn(
        "failure",
        F.when(F.col("got").isNull(), F.lit("the file has no first line or could not be read"))
        .when(~F.col("header_ok"), _header_failure()).when(
            ~F.col("ok"), F.lit("invalid UTF-8 text in file")
        ),
    )
    wh.write(status, "files_status", batch)
    status = spark.read.parquet(wh.path("files_status", batch))
    ok_files = status.filter("ok").select("file_path")

    version, days = process_staged(wh, batch, staged, ok_files, run_time, step)

    _ledger_events(status, run_time, final=True).write.mode("overwrite").parquet(
        f"{wh.path('ledger', batch)}/phase=final"
    )
    step("final")

    commit(wh, batch, version, run_time, days)
    step("commit")
    return LoadResult(batch, outcomes_of(feed_files, routed, status))
