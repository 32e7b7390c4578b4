"""Jobs that run loads into a warehouse and report the tables they leave.

Each ``*_job(spark, folder)`` starts a fresh warehouse folder under the
cluster's checkpoint root, seeded (read-only) with the state tables of
``folder`` unless it says it starts from empty, runs the load, and returns
a DataFrame read back from what the load wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillflow.functions.text import trim_spaces
from tillflow.operators import counts, dedup, files, quality, staging
from tillflow.plans.feed import FeedBatch, run_clock
from tillflow.plans.warehouse import (
    BaseState,
    LoadStopped,
    Warehouse,
    clustered_by_day,
    commit,
    load,
    merge_changed_days,
    outcomes_of,
    process_staged,
    stage_and_check,
    withdraw,
)
from tillflow.schemas import (
    BASE_DATE,
    FACT_DATA_COLUMNS,
    FEED_FILES,
    FEED_LINES,
    FEED_REGISTRY,
    FILE_LEDGER,
    QUARANTINE,
    RUN_COUNTS,
    SALES_FACT,
    WAREHOUSE_TABLES,
)
from tillflow.session import scratch_path, utc_session
from tillflow.sources.tables import read_table


def open_warehouse(
    spark: SparkSession, folder: str, *, from_empty: bool = False, root: str | None = None
) -> tuple[Warehouse, DataFrame, DataFrame]:
    """A new warehouse seeded from ``folder``'s state tables, plus its files and lines."""
    utc_session(spark)
    registry = read_table(spark, folder, "feed_registry", FEED_REGISTRY)
    if from_empty:
        base = BaseState(registry=registry)
    else:
        base = BaseState(
            ledger=read_table(spark, folder, "file_ledger", FILE_LEDGER),
            fact=read_table(spark, folder, "sales_fact", SALES_FACT),
            quarantine=read_table(spark, folder, "quarantine_log", QUARANTINE),
            run_counts=read_table(spark, folder, "run_counts", RUN_COUNTS),
            registry=registry,
        )
    wh = Warehouse(spark, root or scratch_path(spark, "warehouse"), base)
    return (
        wh,
        read_table(spark, folder, "feed_files", FEED_FILES),
        read_table(spark, folder, "feed_lines", FEED_LINES),
    )


def _loaded(spark: SparkSession, folder: str, **kw) -> Warehouse:
    wh, ff, fl = open_warehouse(spark, folder)
    load(wh, ff, fl, run_clock(), **kw)
    return wh


def load_sales_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after one load of the landing folders."""
    return _loaded(spark, folder).fact()


def ledger_after_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The file ledger after one load run."""
    return _loaded(spark, folder).ledger()


def quarantine_after_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table after one load run: earlier rejects plus this run's."""
    return _loaded(spark, folder).quarantine()


def run_counts_after_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-file counts one load run appends."""
    wh, ff, fl = open_warehouse(spark, folder)
    result = load(wh, ff, fl, run_clock())
    return wh.run_counts_of(result.batch_id)


def rerun_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of a second load over an unchanged folder."""
    wh, ff, fl = open_warehouse(spark, folder)
    load(wh, ff, fl, run_clock())
    return load(wh, ff, fl, run_clock()).outcomes


def resume_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after a load stopped part way and then run again."""
    wh, ff, fl = open_warehouse(spark, folder)
    try:
        load(wh, ff, fl, run_clock(), stop_after="fact")
    except LoadStopped:
        pass
    load(wh, ff, fl, run_clock())
    return wh.fact().select(*FACT_DATA_COLUMNS)


def backfill_by_day(
    wh: Warehouse, feed_files: DataFrame, feed_lines: DataFrame, run_time: _dt.datetime, *, base_date: _dt.date = BASE_DATE
) -> None:
    """Load the files one file date at a time, in date order; files without a date come last.

    The lines are first laid out by date, so that each load reads only its own.
    """
    dated = files.with_file_date(files.list_feed_files(feed_files), base_date=base_date).select("file_path", "file_date")
    days = [r[0] for r in dated.select("file_date").distinct().orderBy(F.asc_nulls_last("file_date")).collect()]
    folder = scratch_path(wh.spark, "lines-by-day")
    feed_lines.select(*FEED_LINES.fieldNames()).join(dated.distinct(), "file_path").write.option(
        "compression", "zstd").partitionBy("file_date").parquet(folder)
    lines = wh.spark.read.schema(StructType([*FEED_LINES.fields, StructField("file_date", DateType())])).parquet(folder)
    for day in days:
        of_day = F.col("file_date").eqNullSafe(F.lit(day).cast("date"))
        load(wh, feed_files, lines.where(of_day).drop("file_date"), run_time, only=dated.where(of_day), base_date=base_date)


def day_by_day_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after backfilling an empty warehouse one file date at a time."""
    wh, ff, fl = open_warehouse(spark, folder, from_empty=True)
    backfill_by_day(wh, ff, fl, run_clock())
    return wh.fact().select(*FACT_DATA_COLUMNS)


def withdraw_delivered_files(spark: SparkSession, folder: str, name: str = "sales_day_5.csv") -> DataFrame:
    """Load all files, take back those called ``name``, and list each sale that goes or gives way to another file's."""
    wh, ff, fl = open_warehouse(spark, folder, from_empty=True)
    load(wh, ff, fl, run_clock())
    sources = ff.where(F.col("file_name") == name).select(F.col("file_path").alias("source_file"))
    changes = wh.fact_changes(after=withdraw(wh, sources, run_clock()) - 1)
    revenue = (F.col("price") * F.col("quantity")).cast("decimal(21,2)")
    before = changes.where("change = 'REMOVED'").select("transaction_id", revenue.alias("revenue_before"))
    after = changes.where("change = 'ADDED'").select(
        "transaction_id", revenue.alias("revenue_after"), "store_id", "business_date", "source_file"
    )
    change = F.when(F.col("source_file").isNull(), "REMOVED").otherwise("RESTORED")
    return before.join(after, "transaction_id", "left").select(
        "transaction_id", change.alias("change"), "revenue_before", "revenue_after", "store_id", "business_date", "source_file"
    )


def process_staged_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file counts of processing every accepted file's staged lines in one pass."""
    wh, ff, fl = open_warehouse(spark, folder)
    wh.base.ledger = None
    b = FeedBatch(ff, wh.registry(), fl)
    run_time = run_clock()
    batch = wh.next_batch()
    accepted = b.accepted.select(
        "file_path", "width_expected", "file_date", F.lit(0).cast("long").alias("arrival")
    )
    # Finding the accepted files reads the lines, so it is done once.
    wh.write(accepted, "files", batch)
    accepted = spark.read.parquet(wh.path("files", batch))
    wh.write(stage_and_check(fl, accepted), "staging", batch)
    version, days = process_staged(wh, batch, wh.staged(batch), accepted.select("file_path"), run_time)
    commit(wh, batch, version, run_time, days)
    return wh.run_counts_of(batch).select("source_file", *counts.COUNT_COLUMNS)


def upsert_newer_wins_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table merged with the feed's latest rows, newer wins, as written."""
    b = FeedBatch.from_folder(spark, folder)
    fact = read_table(spark, folder, "sales_fact", SALES_FACT)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"), BaseState(fact=fact))
    batch = wh.next_batch()
    # Lines of a file win by their order, so they need no numbers.
    lines = staging.place_data_lines(b.lines, b.accepted, carry=("width_expected",)).withColumnRenamed("file_line", "line_no")
    ids = quality.split_lines(lines).select(trim_spaces("transaction_id").alias("transaction_id"))
    valid = quality.normalize_valid_rows(quality.check_lines(lines))
    commit(wh, batch, batch, b.run_time, merge_changed_days(wh, batch, valid, b.run_time, *dedup.count_and_repeats(ids)))
    return wh.fact()


def release_quarantined_lines(
    quarantine: DataFrame, fact: DataFrame, run_time: _dt.datetime, root: str
) -> DataFrame:
    """Repair quarantined prices, merge the lines that now pass, and report what each did.

    Writes the merged fact table to ``<root>/fact``, the lines that still fail
    to ``<root>/quarantine`` and the report to ``<root>/released``.
    """
    spark = quarantine.sparkSession
    checked = quality.check_lines(quality.repair_prices(quarantine.withColumnRenamed("error_reason", "first_reason")))
    valid = quality.normalize_valid_rows(checked, keep=("raw_data",))
    dedup.released_sales(fact, valid).write.parquet(f"{root}/released")
    released = spark.read.parquet(f"{root}/released")
    merged = dedup.merge_newer_wins(fact, released, run_time)
    clustered_by_day(merged).write.partitionBy("business_date").parquet(f"{root}/fact")
    failing = checked.filter(~quality.line_is_valid()).withColumn("error_reason", F.col("first_reason"))
    failing.select(*QUARANTINE.fieldNames()).write.parquet(f"{root}/quarantine")
    return released


def release_quarantined_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined sales released by reading the letter O in a price as a zero."""
    released = release_quarantined_lines(
        read_table(spark, folder, "quarantine_log", QUARANTINE),
        read_table(spark, folder, "sales_fact", SALES_FACT), run_clock(), scratch_path(spark, "release"),
    )
    return released.select(
        "transaction_id", "effect", "timestamp", "store_id", "sku", "quantity", "price", "source_file"
    )


def plan_outcomes(
    feed_files: DataFrame, feed_lines: DataFrame, registry: DataFrame, ledger: DataFrame
) -> DataFrame:
    """What one load would do with every delivered file, without running it."""
    ff = feed_files.select("file_path", "file_name", "file_size")
    routed = files.route_files(files.list_feed_files(ff), registry)
    pending = files.skip_loaded_files(routed, ledger)
    checked = files.check_headers(pending, feed_lines)
    ok = checked.filter("header_ok").select("file_path")
    totals = staging.file_line_totals(staging.number_data_lines(feed_lines, ok))
    status = checked.join(totals, checked.file_path == totals.source_file, "left").select(
        "file_path",
        F.col("header_ok").alias("ok"),
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
    )
    return outcomes_of(feed_files, routed, status)


def file_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What one load run does with every delivered file."""
    utc_session(spark)
    return plan_outcomes(
        read_table(spark, folder, "feed_files", FEED_FILES),
        read_table(spark, folder, "feed_lines", FEED_LINES),
        read_table(spark, folder, "feed_registry", FEED_REGISTRY),
        read_table(spark, folder, "file_ledger", FILE_LEDGER),
    )


def setup_tables(wh: Warehouse) -> DataFrame:
    """Create the missing tables of a warehouse and report every table's columns and rows."""
    wh.setup()
    tables = {
        "feed_registry": wh.registry(), "file_ledger": wh.ledger(), "staged_lines": wh.staged_lines(),
        "sales_fact": wh.fact(), "quarantine_log": wh.quarantine(), "run_counts": wh.run_counts(),
    }
    rows = []
    for name, schema in WAREHOUSE_TABLES.items():
        n = tables[name].count()
        rows += [(name, f.name, at, f.dataType.simpleString(), n) for at, f in enumerate(schema.fields, start=1)]
    return wh.spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, row_count bigint"
    )


def setup_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse table's columns and row count after setup (run twice)."""
    wh, _, _ = open_warehouse(spark, folder)
    setup_tables(wh)
    return setup_tables(wh)
