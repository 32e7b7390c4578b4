"""Reports over the warehouse tables as stored: revenue, reconciliation, errors.

Each ``*_job(spark, folder)`` reads the tables of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import audit, reports
from tillflow.schemas import QUARANTINE, RUN_COUNTS, SALES_FACT
from tillflow.sources.tables import read_table


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sales_fact", SALES_FACT)


def store_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct transactions and units per store per business date."""
    return reports.store_daily_summary(_fact(spark, folder), unique_ids=True)


def daily_revenue_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-wide revenue, transactions and units per business date."""
    return reports.daily_revenue_totals(_fact(spark, folder))


def reconciliation_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row reconciling everything loaded so far."""
    runs = read_table(spark, folder, "run_counts", RUN_COUNTS)
    return reports.reconciliation_totals(runs, _fact(spark, folder))


def file_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded run's per-file counts in file order."""
    return reports.file_reconciliation(read_table(spark, folder, "run_counts", RUN_COUNTS))


def errors_by_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per reason text."""
    return reports.errors_by_reason(read_table(spark, folder, "quarantine_log", QUARANTINE))


def errors_by_file_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per source file and reason."""
    return reports.errors_by_file_reason(read_table(spark, folder, "quarantine_log", QUARANTINE))


def fact_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that break the load's own rules."""
    return audit.fact_integrity_check(_fact(spark, folder))


def silent_store_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Periods without sales of stores that had sold before."""
    return reports.silent_store_periods(_fact(spark, folder))
