"""Per-file counts of one load: raw, rejected, valid, within-file duplicates, late.

Lines are counted by file and id, then by file, so neither a large file nor a
repeated id is ever gathered whole in one task's memory.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import trim_spaces

COUNT_COLUMNS = (
    "raw_count",
    "valid_count",
    "error_count",
    "duplicate_count",
    "late_record_count",
)


# Sales whose ids a task counts at once.
PART_SALES = 250_000


def file_counts(checked: DataFrame, files: DataFrame, sales: int | None = None) -> DataFrame:
    """The five run counts of every file in ``files`` (``file_path``), zeros when it has no lines.

    ``checked`` is the output of ``check_lines`` (with ``is_late``). Where the
    number of ``sales`` in it is known, lines move to their id before the first
    count, in parts whose ids fit in memory; a table of all ids that a map task
    reads may not. Lines that share an id take next to no room on that way.
    """
    valid = F.col("error_reason").isNull()
    late = valid & F.col("is_late") if "is_late" in checked.columns else F.lit(False)
    slim = checked.select("source_file", F.when(valid, trim_spaces("transaction_id")).alias("_id"), late.alias("_late"))
    if sales is not None:
        slim = slim.repartition(1 + sales // PART_SALES, "source_file", "_id")
    by_id = slim.groupBy("source_file", "_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if("_late").alias("_late")
    )
    agg = by_id.groupBy("source_file").agg(
        F.sum("_lines").alias("raw_count"),
        F.sum(F.when(F.col("_id").isNull(), F.col("_lines"))).alias("error_count"),
        F.sum(F.when(F.col("_id").isNotNull(), F.col("_lines"))).alias("_valid"),
        F.count("_id").alias("_ids"),
        F.sum("_late").alias("late_record_count"),
    )
    every = files.select(F.col("file_path").alias("source_file")).distinct()
    joined = every.join(agg, "source_file", "left")
    zero = F.lit(0).cast("long")
    raw = F.coalesce("raw_count", zero)
    err = F.coalesce("error_count", zero)
    return joined.select(
        "source_file",
        raw.alias("raw_count"),
        (raw - err).alias("valid_count"),
        err.alias("error_count"),
        (F.coalesce("_valid", zero) - F.coalesce("_ids", zero)).alias("duplicate_count"),
        F.coalesce("late_record_count", zero).alias("late_record_count"),
    )


def run_count_rows(counts: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Counts stamped with the run's time, in the run-count table's layout."""
    return counts.select(
        "source_file",
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        F.lit(run_time).cast("timestamp").alias("run_at"),
    )


def lateness_by_file(flagged: DataFrame) -> DataFrame:
    """Late and future-dated valid rows per file and number of days off the file's date."""
    late = flagged.filter(F.col("is_late"))
    return late.groupBy(
        "source_file",
        F.datediff("file_date", "business_date").cast("int").alias("days_late"),
    ).agg(F.count(F.lit(1)).alias("late_rows"))
