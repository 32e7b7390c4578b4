"""Repeated, stopped and header-only loads, full reports, and unsplit statistics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir, spark
from tillflow.__main__ import print_rows
from tillflow.plans.analytics import price_outliers, revenue_anomalies, sample_per_group
from tillflow.plans.feed import parse_decimals_job
from tillflow.plans.warehouse import LoadStopped, Warehouse, load
from tillflow.sources.landing import landing_manifest_stream
from tillflow.sources.tables import read_table
from tillflow.schemas import SALES_FACT

HEADER = "transaction_id,timestamp,store_id,sku,sku_name,quantity,price"
SALE = "T1,2026-01-01T10:00:00,S1,A,mug,2,3.50"


def delivery(spark, **files):
    """Files as tables: their listing and their lines."""
    listing = [(f"/in/{n}.csv", f"{n}.csv", sum(map(len, lines))) for n, lines in files.items()]
    rows = [(f"/in/{n}.csv", i + 1, line) for n, lines in files.items() for i, line in enumerate(lines)]
    return (spark.createDataFrame(listing, "file_path string, file_name string, file_size long"),
            spark.createDataFrame(rows, "file_path string, line_no int, raw_line string"))


def clock(hour):
    return dt.datetime(2026, 2, 1, hour)


def test_a_header_only_reload_leaves_no_staged_lines(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, *delivery(spark, sales_day_1=[HEADER, SALE], sales_day_2=[HEADER, SALE]), clock(1))
    assert wh.staged_lines().count() == 2
    load(wh, *delivery(spark, sales_day_1=[HEADER]), clock(2))
    assert [r.source_file for r in wh.staged_lines().collect()] == ["/in/sales_day_2.csv"]


def test_a_stopped_run_keeps_its_ledger_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(LoadStopped):
        load(wh, *delivery(spark, sales_day_1=[HEADER, SALE]), clock(1), stop_after="start")
    load(wh, *delivery(spark, sales_day_2=[HEADER, SALE]), clock(2))
    status = {r.file_name: (r.status, r.started_at.hour) for r in wh.ledger().collect()}
    assert status == {"sales_day_1.csv": ("PROCESSING", 1), "sales_day_2.csv": ("SUCCESS", 2)}


def test_reports_print_every_row(spark, capsys):
    print_rows(spark.range(1500))
    assert len(capsys.readouterr().out.splitlines()) == 1501


def test_positive_is_null_without_a_price(spark):
    rows = parse_decimals_job(spark, scale_dir("sf0.01"))
    assert rows.where("price IS NULL AND positive IS NOT NULL").isEmpty()


def test_small_skus_and_long_histories_are_judged(spark):
    lines = spark.createDataFrame(
        [("f", i, f"T{i}", "A", Decimal(p)) for i, p in enumerate(["5.00", "5.00", "5.00", "5.00", "90.00"])],
        "source_file string, line_no int, transaction_id string, sku string, price decimal(10,2)")
    assert [r.line_no for r in price_outliers(lines).collect()] == [4]
    days = spark.range(60).select(
        F.lit("S").alias("store_id"), F.date_add(F.lit(dt.date(2026, 1, 1)), F.col("id").cast("int")).alias("business_date"),
        F.lit(1).alias("quantity"), (F.col("id") % 2 + F.when(F.col("id") == 59, 100).otherwise(10)).cast("decimal(10,2)").alias("price"))
    last = revenue_anomalies(days).orderBy(F.desc("business_date")).first()
    assert last.history_days == 59 and last.is_anomaly


def test_samples_do_not_depend_on_the_partitioning(spark):
    rows = spark.range(300).select((F.col("id") % 2).alias("k"), (F.col("id") % 150).alias("v"))
    picked = [sorted(map(tuple, sample_per_group(rows.repartition(n), "k", 5, 1).collect())) for n in (1, 7)]
    assert picked[0] == picked[1] and len(picked[0]) == 10


def test_a_missing_table_is_an_error_and_a_folder_can_be_streamed(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "sales_fact", SALES_FACT).count()
    assert landing_manifest_stream(spark, str(tmp_path)).isStreaming
