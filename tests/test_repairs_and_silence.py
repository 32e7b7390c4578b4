"""Staged lines, released quarantine lines and silent stores; lines and sales are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import assert_same_rows, scale_dir, spark
from tillflow.plans.feed import number_data_lines_job
from tillflow.plans.feed_sql import NUMBER_DATA_LINES_SQL
from tillflow.plans.load_jobs import release_quarantined_lines
from tillflow.plans.reports import silent_store_periods_job
from tillflow.operators.reports import silent_store_periods
from tillflow.schemas import QUARANTINE, SALES_FACT

SILENT_STORE_PERIODS_SQL = """
WITH last AS (SELECT max(business_date) AS day FROM sales_fact),
first AS (SELECT store_id, min(business_date) AS day FROM sales_fact GROUP BY store_id),
dates AS (SELECT store_id, CAST(unnest(generate_series(first.day, last.day, INTERVAL 1 DAY)) AS DATE) AS day FROM first, last),
silent AS (SELECT store_id, day FROM dates EXCEPT SELECT store_id, business_date FROM sales_fact),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT store_id, min(day) AS silent_from, max(day) AS silent_to, CAST(count(*) AS INTEGER) AS n_days,
       max(day) = (SELECT day FROM last) AS still_silent
FROM runs GROUP BY store_id, run
"""


def sale(key, day, store="S1", hour=10, price="1.00"):
    at = dt.datetime(2026, 1, day, hour)
    return (key, at, at.date(), store, "A", "MUG", 1, Decimal(price), at, "old.csv")


def test_silent_periods_equal_a_calendar(spark):
    for name in ("odd", "sf0.001", "sf0.01"):
        assert_same_rows(silent_store_periods_job(spark, scale_dir(name)), scale_dir(name), SILENT_STORE_PERIODS_SQL)
    fact = spark.createDataFrame([sale("a", 1), sale("b", 1), sale("c", 4), sale("d", 6, ""), sale("e", 2, "")], SALES_FACT)
    day = lambda n: dt.date(2026, 1, n)
    assert sorted(map(tuple, silent_store_periods(fact).collect())) == [
        ("", day(3), day(5), 3, False), ("S1", day(2), day(3), 2, False), ("S1", day(5), day(6), 2, True)]
    assert silent_store_periods(fact.limit(0)).count() == 0


def test_repaired_lines_are_released_and_others_stay(spark, tmp_path):
    line = "{},2026-01-02T{:02}:00:00,SO1,A,Oslo mug,2,{}".format
    log = [("b.csv", 1, line("new", 10, "12.O0")), ("a.csv", None, line("new", 10, "3.oO")), ("a.csv", 7, line("new", 10, "4.00")),
           ("a.csv", 8, line("older", 9, "O.50")), ("a.csv", 9, line("newer", 11, "1O")), ("a.csv", 10, line("bad", 9, "n/a")),
           ("a.csv", 11, line("wide", 9, "1.00,O")), ("a.csv", 12, "short")]
    at = dt.datetime(2026, 1, 3)
    quarantine = spark.createDataFrame([(*row, "INVALID_PRICE", at) for row in log + log[:1]], QUARANTINE)
    fact = spark.createDataFrame([sale("older", 2), sale("newer", 2), sale("other", 1)], SALES_FACT)
    found = release_quarantined_lines(quarantine, fact, at, str(tmp_path / "out")).collect()
    assert {(r.transaction_id, r.effect, str(r.price), r.source_file, r.store_id, r.sku_name) for r in found} == {
        ("new", "INSERTED", "4.00", "a.csv", "SO1", "OSLO MUG"), ("older", "KEPT", "0.50", "a.csv", "SO1", "OSLO MUG"),
        ("newer", "REPLACED", "10.00", "a.csv", "SO1", "OSLO MUG")}
    merged = {r.transaction_id: str(r.price) for r in spark.read.parquet(str(tmp_path / "out/fact")).collect()}
    assert merged == {"new": "4.00", "older": "1.00", "newer": "10.00", "other": "1.00"}
    left = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert sorted(r.line_no for r in left) == [10, 11, 12] and {r.error_reason for r in left} == {"INVALID_PRICE"}


def test_staged_lines_are_read_back(spark):
    assert_same_rows(number_data_lines_job(spark, scale_dir("odd")), scale_dir("odd"), NUMBER_DATA_LINES_SQL)
