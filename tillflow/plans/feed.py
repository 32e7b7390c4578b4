"""One batch over a feed, with no stored state: the stateless half of a load.

``FeedBatch`` wires the operators into the load's dataflow once, lazily:

    files -> listed -> routed -> header-checked -> accepted
    lines -> data lines (numbered per accepted file) -> checked -> valid
          -> latest per transaction -> per-file counts, summaries, audits

Each ``*_job(spark, folder)`` function below reads the tables of a data
folder and returns one report of that batch as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import trim_spaces
from tillflow.operators import audit, counts, dedup, files, quality, reports, staging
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
)
from tillflow.session import scratch_path
from tillflow.sources.tables import read_table


def run_clock() -> _dt.datetime:
    """The run's time: one value, to the second, for every row a run stamps."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)


@dataclass
class FeedBatch:
    """The files, registry and lines of one batch, and every stage derived from them."""

    files: DataFrame
    registry: DataFrame
    lines: DataFrame
    base_date: _dt.date = BASE_DATE
    run_time: _dt.datetime = field(default_factory=run_clock)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "FeedBatch":
        return cls(
            files=read_table(spark, folder, "feed_files", FEED_FILES),
            registry=read_table(spark, folder, "feed_registry", FEED_REGISTRY),
            lines=read_table(spark, folder, "feed_lines", FEED_LINES),
            **kw,
        )

    @cached_property
    def listed(self) -> DataFrame:
        return files.list_feed_files(self.files)

    @cached_property
    def routed(self) -> DataFrame:
        return files.route_files(self.listed, self.registry)

    @cached_property
    def headers(self) -> DataFrame:
        return files.check_headers(self.routed, self.lines)

    @cached_property
    def accepted(self) -> DataFrame:
        ok = self.headers.filter("header_ok").select(
            "file_path", "file_name", "file_size", "pattern",
            F.col("width").alias("width_expected"),
        )
        return files.with_file_date(ok, base_date=self.base_date)

    @cached_property
    def data_lines(self) -> DataFrame:
        return staging.number_data_lines(
            self.lines, self.accepted, carry=("width_expected", "file_date")
        )

    @cached_property
    def checked(self) -> DataFrame:
        return quality.check_lines(self.data_lines)

    @cached_property
    def valid(self) -> DataFrame:
        return quality.normalize_valid_rows(self.checked)

    @cached_property
    def latest(self) -> DataFrame:
        return dedup.latest_per_transaction(self.valid)

    @cached_property
    def counts(self) -> DataFrame:
        return counts.file_counts(self.checked, self.accepted)

    def reconciliation(self) -> DataFrame:
        """Totals of loading this batch into an empty warehouse.

        One aggregate over the checked lines: the clean rows of a load from
        empty are exactly its distinct valid ids (one latest row each).
        """
        c = self.checked
        valid = F.col("error_reason").isNull()
        t = c.agg(
            F.count(F.lit(1)).alias("raw_total"),
            F.count_distinct(F.when(valid, trim_spaces("transaction_id"))).alias("clean_loaded"),
            F.count("error_reason").alias("error_total"),
            F.count_if(valid).alias("valid_total"),
            F.count_if(valid & F.col("is_late")).alias("late_total"),
        )
        return t.select(
            "raw_total",
            "clean_loaded",
            "error_total",
            (F.col("valid_total") - F.col("clean_loaded")).alias("duplicates_removed"),
            "late_total",
        )


def _batch(spark: SparkSession, folder: str) -> FeedBatch:
    return FeedBatch.from_folder(spark, folder)


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_fact", SALES_FACT)


# ---- files -----------------------------------------------------------------

def list_feed_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files a load may take: name, path and byte size."""
    return _batch(spark, folder).listed.select("file_path", "file_name", "file_size")


def feed_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """The registry as rules: pattern, ordered header columns, field count, description."""
    return files.feed_rules(read_table(spark, folder, "feed_registry", FEED_REGISTRY))


def route_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed file with the feed pattern it is routed to (null when unknown)."""
    return _batch(spark, folder).routed.select(
        "file_path", "file_name", "pattern", "expected_columns"
    )


def skip_loaded_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routed files still to load, with the status and size their ledger row records."""
    b = _batch(spark, folder)
    ledger = read_table(spark, folder, "file_ledger", FILE_LEDGER)
    return files.skip_loaded_files(b.routed, ledger).select(
        "file_path", "file_name", "file_size", "ledger_status", "ledger_size"
    )


def check_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed file's first line against its feed's header."""
    return _batch(spark, folder).headers.select("file_path", "got", "header_ok")


def file_business_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """The date each delivered file's name stands for."""
    f = read_table(spark, folder, "feed_files", FEED_FILES)
    return files.with_file_date(f).select("file_path", "file_name", "file_date")


def number_data_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the data lines of every accepted file, numbered from one per file.

    The lines are written as a run's staging in a new warehouse folder, which
    replaces each staged file's lines and keeps other files' lines, and the
    staged table is read back.
    """
    from tillflow.plans.warehouse import Warehouse, commit

    b = _batch(spark, folder)
    wh = Warehouse(spark, scratch_path(spark, "staging"))
    batch = wh.next_batch()
    wh.write(staging.place_data_lines(b.lines, b.accepted), "staging", batch)
    wh.write(b.accepted.select("file_path", F.lit(True).alias("header_ok")), "files_status", batch)
    commit(wh, batch, 0, b.run_time)
    return wh.staged_lines()


# ---- lines -----------------------------------------------------------------

def split_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each data line's field count and its seven positional fields."""
    s = quality.split_lines(_batch(spark, folder).data_lines)
    return s.select("source_file", "line_no", "width", *quality.FIELD_NAMES)


def width_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines with the wrong number of fields, with the reason text."""
    return quality.width_check(_batch(spark, folder).checked)


def _well_formed(b: FeedBatch) -> DataFrame:
    return b.checked.filter(F.col("width") == F.col("width_expected"))


def parse_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """The event time of each well-formed line as an instant, null when invalid."""
    return _well_formed(_batch(spark, folder)).select("source_file", "line_no", "ts")


def parse_decimals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price of each well-formed line as decimal(10,2), and whether it is positive."""
    return _well_formed(_batch(spark, folder)).select(
        "source_file", "line_no", "price", "positive"
    )


def parse_integers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quantity of each well-formed line as a 32-bit integer, null when invalid."""
    return _well_formed(_batch(spark, folder)).select("source_file", "line_no", "quantity")


def validate_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each data line with the first rule it fails, or null when valid."""
    return _batch(spark, folder).checked.select(
        "source_file", "line_no", "raw_line", "error_reason"
    )


def quarantine_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected data line with its reason and the run's time, as appended.

    The rows are appended as one run's part of a quarantine table in a new
    folder and read back.
    """
    b = _batch(spark, folder)
    out = scratch_path(spark, "quarantine") + "/batch_id=1"
    quality.quarantine_rows(b.checked, b.run_time).write.parquet(out)
    return spark.read.schema(QUARANTINE).parquet(out)


def normalize_valid_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid data line as a typed sale."""
    return _batch(spark, folder).valid


def flag_late_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows whose business date differs from their file's date."""
    return quality.flag_late_rows(_batch(spark, folder).checked)


def unquarantined_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines without a quarantine record at the same file and line."""
    b = _batch(spark, folder)
    q = read_table(spark, folder, "quarantine_log", QUARANTINE)
    return quality.unquarantined_lines(
        b.data_lines.select("source_file", "line_no", "raw_line"), q
    )


# ---- dedup and counts ------------------------------------------------------

def latest_per_transaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id: its latest valid row across all accepted files."""
    return _batch(spark, folder).latest.select(*[c for c in FACT_DATA_COLUMNS])


def per_file_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Data, rejected and valid lines per accepted file."""
    return _batch(spark, folder).counts.select(
        "source_file", "raw_count", "error_count", "valid_count"
    )


def within_file_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows repeating an id already seen in the same file, per file."""
    return _batch(spark, folder).counts.select("source_file", "duplicate_count")


def late_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows dated off their file's date, per file."""
    return _batch(spark, folder).counts.select("source_file", "late_record_count")


def lateness_by_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late and future-dated rows per file and number of days off."""
    return counts.lateness_by_file(quality.flag_late_rows(_batch(spark, folder).checked))


def superseded_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines that lost deduplication, with the winner's file and line."""
    b = _batch(spark, folder)
    return dedup.superseded_lines(b.valid)


def line_fates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line as loaded, rejected or superseded."""
    b = _batch(spark, folder)
    return dedup.line_fates(b.checked, b.latest)


def feed_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation totals of loading every accepted file into an empty warehouse."""
    return _batch(spark, folder).reconciliation()


def late_revenue_by_store_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per store-day, revenue of winning rows that arrived in later-dated files."""
    b = _batch(spark, folder)
    return reports.late_revenue_by_store_day(b.latest, b.accepted)


def feed_store_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store per day straight from the feed, validated and deduplicated."""
    return reports.store_daily_summary(_batch(spark, folder).latest, unique_ids=True)


# ---- feed audits -----------------------------------------------------------

def cross_file_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose valid rows arrive in more than one file."""
    return audit.cross_file_duplicates(_batch(spark, folder).valid)


def conflicting_resends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose valid rows disagree on store, SKU, quantity or price."""
    return audit.conflicting_resends(_batch(spark, folder).valid)


def top_repeated_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ids with the most valid lines."""
    return audit.top_repeated_ids(_batch(spark, folder).valid)


# ---- merge previews against the stored fact table --------------------------

def store_moves_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales that the batch's newer rows move to another store or day."""
    return audit.store_moves(_fact(spark, folder), _batch(spark, folder).latest)


def upsert_change_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the merge inserts, replaces, or keeps against equal or older rows."""
    return audit.upsert_change_summary(_fact(spark, folder), _batch(spark, folder).latest)


def restated_store_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store-days whose totals the merge changes, before and after."""
    b = _batch(spark, folder)
    fact = _fact(spark, folder)
    after = dedup.merge_newer_wins(fact, b.latest, b.run_time)
    return audit.restated_store_days(fact, after)


def audit_loaded_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each file recorded as loaded, checked against what the stored tables hold of it."""
    b = _batch(spark, folder)
    table = lambda name, schema: read_table(spark, folder, name, schema)
    return audit.audit_loaded_files(
        b.accepted, b.checked, b.valid, table("file_ledger", FILE_LEDGER), table("run_counts", RUN_COUNTS),
        table("quarantine_log", QUARANTINE), table("sales_fact", SALES_FACT),
    )
