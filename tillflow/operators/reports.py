"""Reports on the warehouse tables: revenue, reconciliation and error profiles.

All are grouped aggregates that Spark combines on the map side; money stays
decimal end to end (price decimal(10,2) x quantity sums to decimal(31,2)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.schemas import REVENUE_TYPE


def line_revenue() -> Column:
    """Revenue of one sale line: unit price times quantity, exact decimal."""
    return F.col("price") * F.col("quantity")


def store_daily_summary(fact: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Revenue, distinct transactions and units per store per business date, ordered.

    With ``unique_ids`` (rows already one per id, as after deduplication)
    the distinct count is a plain count, which saves a shuffle.
    """
    transactions = F.count(F.lit(1)) if unique_ids else F.count_distinct("transaction_id")
    return (
        fact.groupBy("store_id", "business_date")
        .agg(
            F.sum(line_revenue()).cast(REVENUE_TYPE).alias("total_revenue"),
            transactions.alias("total_transactions"),
            F.sum("quantity").cast("long").alias("total_units"),
        )
        .orderBy("store_id", "business_date")
    )


def daily_revenue_totals(fact: DataFrame) -> DataFrame:
    """Chain-wide revenue, transactions (rows) and units per business date."""
    return fact.groupBy("business_date").agg(
        F.sum(line_revenue()).cast(REVENUE_TYPE).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("quantity").cast("long").alias("total_units"),
    )


def reconciliation_totals(run_counts: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: raw, clean, error, duplicates-removed and late totals; zeros when empty.

    ``duplicates_removed`` is the remainder sum(valid) - fact rows, so the
    five totals reconcile by construction.
    """
    zero = F.lit(0).cast("long")
    logs = run_counts.select(
        F.col("raw_count").cast("long").alias("raw"),
        F.col("error_count").cast("long").alias("err"),
        F.col("valid_count").cast("long").alias("ok"),
        F.col("late_record_count").cast("long").alias("late"),
        zero.alias("facts"),
    )
    facts = fact.select(zero.alias("raw"), zero.alias("err"), zero.alias("ok"), zero.alias("late"),
                        F.lit(1).cast("long").alias("facts"))
    # One global aggregate over both tables: always exactly one row.
    totals = logs.unionByName(facts).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("raw", "err", "ok", "late", "facts")]
    )
    return totals.select(
        F.col("raw").alias("raw_total"),
        F.col("facts").alias("clean_loaded"),
        F.col("err").alias("error_total"),
        (F.col("ok") - F.col("facts")).alias("duplicates_removed"),
        F.col("late").alias("late_total"),
    )


def file_reconciliation(run_counts: DataFrame) -> DataFrame:
    """Every recorded run's per-file counts, in file order."""
    return run_counts.select(
        "source_file",
        "raw_count",
        "valid_count",
        "error_count",
        F.col("duplicate_count").alias("within_file_duplicates"),
        "late_record_count",
    ).orderBy("source_file")


def errors_by_reason(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per full reason text, repeated rows included."""
    return quarantine.groupBy("error_reason").agg(F.count(F.lit(1)).alias("error_count"))


def errors_by_file_reason(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows and distinct line numbers per source file and reason."""
    return quarantine.groupBy("source_file", "error_reason").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )


def late_revenue_by_store_day(latest: DataFrame, files: DataFrame) -> DataFrame:
    """Per store-day, the revenue that arrived in files dated after the sale's day.

    ``latest`` holds the winning row per transaction (with ``source_file``),
    ``files`` each file's ``file_path`` and ``file_date``. A day's late
    revenue is what changed after the day had closed; files without a date
    count as on time.
    """
    dated = latest.join(
        files.select(F.col("file_path").alias("source_file"), "file_date"), "source_file", "left"
    )
    late = F.coalesce(F.col("file_date") > F.col("business_date"), F.lit(False))
    zero = F.lit(0).cast(REVENUE_TYPE)
    return dated.groupBy("store_id", "business_date").agg(
        F.coalesce(F.sum(F.when(late, line_revenue())), zero).cast(REVENUE_TYPE).alias("late_revenue"),
        F.count_if(late).alias("late_transactions"),
        F.coalesce(F.sum(F.when(~late, line_revenue())), zero).cast(REVENUE_TYPE).alias("on_time_revenue"),
    )


def silent_store_periods(fact: DataFrame) -> DataFrame:
    """Runs of dates, up to the table's last one, on which a store that had sold before sold nothing.

    ``still_silent`` marks a run that lasts to the table's last date. Sales are
    reduced to one row per store and date before any store's dates are ordered.
    """
    last = fact.agg(F.max("business_date")).scalar()
    later = F.lead("business_date").over(Window.partitionBy("store_id").orderBy("business_date"))
    days = fact.select("store_id", "business_date").distinct().withColumn(
        "silent_to", F.coalesce(F.date_sub(later, 1), last)
    )
    return days.filter(F.col("silent_to") > F.col("business_date")).select(
        "store_id",
        F.date_add("business_date", 1).alias("silent_from"),
        "silent_to",
        F.datediff("silent_to", "business_date").alias("n_days"),
        (F.col("silent_to") == last).alias("still_silent"),
    )
