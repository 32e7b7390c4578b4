"""Loads against stored state: backfill, streaming, restarts and setup."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import scale_dir
from tillflow.operators.files import register_feeds
from tillflow.plans.load_jobs import backfill_by_day, open_warehouse, setup_tables
from tillflow.plans.warehouse import BaseState, Warehouse, load
from tillflow.schemas import FACT_DATA_COLUMNS, FEED_REGISTRY, WAREHOUSE_TABLES
from tillflow.operators.reports import reconciliation_totals, store_daily_summary

RUN = dt.datetime(2026, 2, 1, 12)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_loads_one_date_at_a_time(spark, tmp_path):
    folder = scale_dir("sf0.001")
    wh, ff, fl = open_warehouse(spark, folder, from_empty=True, root=str(tmp_path / "a"))
    days = ["sales_day_2.csv", "sales_day_10.csv", "sales_day_03.csv", "sales_day_3.csv", "notes.txt"]
    ff = ff.where(F.col("file_name").isin(days))
    backfill_by_day(wh, ff, fl, RUN)
    assert len(wh.committed()) == 3
    # One load of all, whose ties follow the files' days, leaves the same tables.
    one, _, _ = open_warehouse(spark, folder, from_empty=True, root=str(tmp_path / "b"))
    day = F.regexp_extract("file_name", "[0-9]+", 0).cast("long")
    load(one, ff, fl, RUN, arrival=ff.where("file_name != 'notes.txt'").select("file_path", day.alias("arrival")))
    assert rows(wh.fact().select(*FACT_DATA_COLUMNS)) == rows(one.fact().select(*FACT_DATA_COLUMNS))
    assert rows(wh.run_counts().drop("run_at")) == rows(one.run_counts().drop("run_at"))
    led = ("started_at", "ingested_at")
    assert rows(wh.ledger().drop(*led)) == rows(one.ledger().drop(*led))


def test_setup_creates_missing_tables_and_is_repeatable(spark, tmp_path):
    registry = spark.createDataFrame([("p", "a,b", None)], FEED_REGISTRY)
    wh = Warehouse(spark, str(tmp_path / "wh"), BaseState(registry=registry))
    first = rows(setup_tables(wh))
    second = rows(setup_tables(wh))
    assert first == second
    names = {r[0] for r in first}
    assert names == set(WAREHOUSE_TABLES)
    counts = {r[0]: r[4] for r in first}
    assert counts["feed_registry"] == 1 and counts["sales_fact"] == 0
    assert all(os.path.isdir(wh.path(t)) for t in ("feed_registry", "ledger", "staging", "fact", "quarantine", "run_counts"))


def test_registrations_are_stored_for_later_sessions(spark, tmp_path):
    header = "transaction_id,timestamp,store_id,sku,sku_name,quantity,price"
    line = "T1,2026-01-01T10:00:00,S1,A,mug,2,3.50"
    files = spark.createDataFrame([("/in/online_1.csv", "online_1.csv", 9)], "file_path string, file_name string, file_size long")
    lines = spark.createDataFrame([("/in/online_1.csv", i, t) for i, t in ((1, header), (2, line))], "file_path string, line_no int, raw_line string")
    root = str(tmp_path / "wh")
    Warehouse(spark, root).setup()
    assert [r.outcome for r in load(Warehouse(spark, root), files, lines, RUN).outcomes.collect()] == ["UNKNOWN_FEED"]
    for columns in (header, "changed,later"):
        Warehouse(spark, root).register(spark.createDataFrame([(r"^online_\d+\.csv$", columns, None)], FEED_REGISTRY))
    assert len(Warehouse(spark, root).registry().collect()) == 2
    assert [r.outcome for r in load(Warehouse(spark, root), files, lines, RUN).outcomes.collect()] == ["LOADED"]


def test_register_feeds_keeps_existing_and_first_registration(spark):
    registry = spark.createDataFrame([("^a$", "x,y", "old")], FEED_REGISTRY)
    new = spark.createDataFrame(
        [("^a$", "z", "changed", 1), ("^b$", "p", "first", 2), ("^b$", "q", "second", 3)],
        "pattern string, expected_cols string, description string, seq long",
    )
    assert rows(register_feeds(registry, new)) == [("^a$", "x,y", "old"), ("^b$", "p", "first")]
