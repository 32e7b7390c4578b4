"""Audits of the feed and of what a merge does to the fact table.

Feed audits group valid rows by transaction id; fact audits compare the
stored row of an id with its incoming latest row. Both shuffle on the id
only, and every per-id count is combined on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.text import trim_spaces
from tillflow.operators.dedup import compare_with_stored
from tillflow.operators.reports import store_daily_summary
from tillflow.schemas import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    MAX_SKU_LENGTH,
    NULL_SKU_NAME,
    SKU_TOO_LONG,
)

CHANGE_KINDS = ("INSERTED", "REPLACED", "KEPT_EQUAL", "KEPT_NEWER")


def cross_file_duplicates(valid: DataFrame) -> DataFrame:
    """Ids whose valid rows arrive in two or more files, with file and line counts."""
    per_id = valid.groupBy("transaction_id").agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_id.filter(F.col("n_files") >= 2)


def conflicting_resends(valid: DataFrame) -> DataFrame:
    """Ids whose valid rows disagree on store, SKU, quantity or price."""
    per_id = valid.groupBy("transaction_id").agg(
        F.count_distinct("store_id", "sku", "quantity", "price").alias("n_versions"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return per_id.filter(F.col("n_versions") >= 2)


def top_repeated_ids(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most valid lines (ties by id), ranked from 1."""
    per_id = valid.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_distinct("source_file").alias("n_files"),
    )
    order = [F.col("valid_lines").desc(), F.col("transaction_id").asc()]
    top = per_id.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "transaction_id", "valid_lines", "n_files")


def store_moves(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored sales that a strictly newer row moves to another store or business date."""
    pair = compare_with_stored(fact, latest).filter(F.col("change") == "REPLACED")
    moved = (F.col("old_store_id") != F.col("new_store_id")) | (
        F.col("old_business_date") != F.col("new_business_date")
    )
    return pair.filter(moved).select(
        "transaction_id",
        "old_store_id",
        "old_business_date",
        "new_store_id",
        "new_business_date",
    )


def upsert_change_summary(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Ids inserted, replaced, kept on equal time and kept as newer, with day moves."""
    pair = compare_with_stored(fact, latest).filter(F.col("change") != "UNTOUCHED")
    moved = (F.col("change") == "REPLACED") & (
        F.col("old_business_date") != F.col("new_business_date")
    )
    counts = pair.groupBy("change").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(moved).alias("moved_day"),
    )
    kinds = fact.sparkSession.createDataFrame([(k,) for k in CHANGE_KINDS], "change string")
    zero = F.lit(0).cast("long")
    return kinds.join(F.broadcast(counts), "change", "left").select(
        "change",
        F.coalesce("n_ids", zero).alias("n_ids"),
        F.coalesce("moved_day", zero).alias("moved_day"),
    )


def restated_store_days(before_fact: DataFrame, after_fact: DataFrame) -> DataFrame:
    """Store-days whose revenue, transactions or units change with a merge."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        s = store_daily_summary(df)
        return s.select(
            "store_id",
            "business_date",
            F.col("total_revenue").alias("revenue_" + tag),
            F.col("total_transactions").alias("transactions_" + tag),
            F.col("total_units").alias("units_" + tag),
        )

    both = side(before_fact, "before").join(
        side(after_fact, "after"), ["store_id", "business_date"], "full_outer"
    )
    changed = (
        ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))
        | ~F.col("transactions_before").eqNullSafe(F.col("transactions_after"))
        | ~F.col("units_before").eqNullSafe(F.col("units_after"))
    )
    return both.filter(changed).select(
        "store_id",
        "business_date",
        "revenue_before",
        "revenue_after",
        "transactions_before",
        "transactions_after",
        "units_before",
        "units_after",
    )


def fact_integrity_check(fact: DataFrame) -> DataFrame:
    """Stored rows that break the load's own rules, with the first failed check."""
    violation = (
        F.when(F.col("business_date") != F.to_date("timestamp"), F.lit("DATE_MISMATCH"))
        .when(F.length("sku") > MAX_SKU_LENGTH, F.lit(SKU_TOO_LONG))
        .when(trim_spaces("sku_name") == "", F.lit(NULL_SKU_NAME))
        .when(F.col("sku_name") != F.upper("sku_name"), F.lit("NAME_NOT_UPPER"))
        .when(F.col("quantity") <= 0, F.lit(INVALID_QUANTITY))
        .when(F.col("price") < 0, F.lit(INVALID_PRICE))
    )
    return fact.select("transaction_id", violation.alias("violation")).filter(
        F.col("violation").isNotNull()
    )


def audit_loaded_files(
    accepted: DataFrame, checked: DataFrame, valid: DataFrame, ledger: DataFrame, run_counts: DataFrame,
    quarantine: DataFrame, fact: DataFrame,
) -> DataFrame:
    """Per file recorded as loaded at its present size: what the warehouse kept of its lines.

    Line counts of the ledger, of the last run-count row and of the file;
    rejected lines that the quarantine lacks; and ids whose newest valid line
    the fact table lacks or holds in an older version, with their revenue.
    """
    done = ledger.where("status = 'SUCCESS'").select("file_path", "file_size", F.col("row_count").alias("ledger_lines"))
    loaded = accepted.join(done, ["file_path", "file_size"]).select(F.col("file_path").alias("source_file"), "ledger_lines")
    counted = run_counts.groupBy("source_file").agg(F.max_by("raw_count", F.struct("run_at", "raw_count")).alias("counted_lines"))

    lines = checked.join(loaded.select("source_file"), "source_file", "left_semi")
    kept = quarantine.select("source_file", F.col("raw_data").alias("raw_line")).distinct()
    unkept = lines.where("error_reason IS NOT NULL").join(kept, ["source_file", "raw_line"], "left_anti")
    newest = F.min(F.struct(
        F.negative(F.unix_micros("timestamp")).alias("_newest"), "line_no", "timestamp", (F.col("price") * F.col("quantity")).alias("revenue")
    ))
    sales = valid.join(loaded.select("source_file"), "source_file", "left_semi").groupBy("source_file", "transaction_id").agg(newest.alias("sale"))
    stored = fact.select("transaction_id", F.col("timestamp").alias("stored_at"))
    lost = sales.join(stored, "transaction_id", "left").where("stored_at IS NULL OR stored_at < sale.timestamp")

    per_file = lambda rows, *values: rows.groupBy("source_file").agg(*values)
    zero = lambda c: F.coalesce(c, F.lit(0))
    return (
        loaded.join(counted, "source_file", "left")
        .join(per_file(lines, F.count(F.lit(1)).alias("found")), "source_file", "left")
        .join(per_file(unkept, F.count(F.lit(1)).alias("unkept")), "source_file", "left")
        .join(per_file(lost, F.count(F.lit(1)).alias("lost"), F.sum("sale.revenue").alias("revenue")), "source_file", "left")
        .select("source_file", "ledger_lines", "counted_lines", zero("found").alias("found_lines"), zero("unkept").alias("unkept_rejects"),
                zero("lost").alias("lost_sales"), zero("revenue").cast("decimal(31,2)").alias("lost_revenue"))
    )
