"""The latest rows and the counts are the same whichever way lines are moved."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillflow.operators import counts, dedup


@pytest.fixture
def sales(spark):
    """Made-up sales: a third of all lines share one id, and every other id comes twice."""
    line = F.col("id")
    return spark.range(300).select(
        F.when(line % 3 == 0, "hot").otherwise(F.concat(F.lit("t"), (line % 150).cast("string"))).alias("transaction_id"),
        F.concat(F.lit("/in/"), (line % 2).cast("string")).alias("source_file"), line.cast("int").alias("line_no"),
        F.timestamp_seconds(line % 7).alias("timestamp"), F.lit("2026-01-01").cast("date").alias("business_date"),
        F.lit("s").alias("store_id"), F.lit("k").alias("sku"), F.lit("N").alias("sku_name"),
        F.lit(1).alias("quantity"), F.lit(1).cast("decimal(10,2)").alias("price"),
        F.when(line % 50 == 1, "INVALID_PRICE").alias("error_reason"), (line % 5 == 0).alias("is_late"),
    )


def test_latest_rows_do_not_depend_on_where_lines_are_combined(sales):
    first, after = (dedup.latest_per_transaction(sales, combine_first=c) for c in (True, False))
    assert sorted(first.collect()) == sorted(after.collect())
    # Below the shuffle of whole rows, map tasks neither sort nor combine them.
    plan = after._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("REPARTITION_BY_COL"):]


def test_an_id_on_a_third_of_the_lines_is_noticed(sales, monkeypatch):
    assert dedup.count_and_repeats(sales) == (300, False)
    monkeypatch.setattr(dedup, "TASK_ROWS", 20)
    assert dedup.count_and_repeats(sales) == (300, True)
    assert dedup.count_and_repeats(sales.where("transaction_id != 'hot'")) == (200, False)
    assert dedup.count_and_repeats(sales.limit(0)) == (0, False)


def test_counts_do_not_depend_on_the_parts_lines_are_moved_in(sales, monkeypatch):
    monkeypatch.setattr(counts, "PART_SALES", 50)
    files = sales.select(F.col("source_file").alias("file_path")).distinct()
    moved = sorted(map(tuple, counts.file_counts(sales, files, 300).collect()))
    assert moved == sorted(map(tuple, counts.file_counts(sales, files).collect()))
    # Each file: 150 lines, 50 of them of the one id.
    rows = [r.asDict() for r in sales.collect()]
    for name, raw, valid, errors, duplicates, late in moved:
        own = [r for r in rows if r["source_file"] == name]
        good = [r for r in own if r["error_reason"] is None]
        assert (raw, valid, errors) == (len(own), len(good), len(own) - len(good))
        assert duplicates == len(good) - len({r["transaction_id"] for r in good})
        assert late == sum(r["is_late"] for r in good)
