"""Column helpers on edge values, accounting laws, and the shape of the plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from tillflow.functions import (
    file_date,
    is_positive_number,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    strip_whitespace,
)
from tillflow.plans.feed import FeedBatch

INTEGERS = {
    "3": 3, "+3": 3, "-1": -1, " 3 ": 3,
    "": None, "3.0": None, "2.5": None, "1e2": None, "1_000": None, "0x1F": None,
    "2147483648": None, "two": None, "\t3": None, "3\r": None, "3\n": None,
}
DECIMALS = {
    "1e2": Decimal("100.00"), ".5": Decimal("0.50"), "5.": Decimal("5.00"), "-1": Decimal("-1.00"),
    "0.004": Decimal("0.00"), "1.005": Decimal("1.01"),
    "1.0049999999999999999999": Decimal("1.00"), "99999999.994": Decimal("99999999.99"),
    "": None, "12.O0": None, "NaN": None, "Infinity": None, "1_000.5": None, "1e25": None,
    "99999999.995": None, "$12.50": None, "n/a": None, "3\r": None,
}
TIMESTAMPS = {
    "2026-01-01": dt.datetime(2026, 1, 1),
    "2026-01-01 10:00": dt.datetime(2026, 1, 1, 10),
    "2026-01-01T10:00:00": dt.datetime(2026, 1, 1, 10),
    "2026-01-01T10:00:00.25": dt.datetime(2026, 1, 1, 10, 0, 0, 250000),
    "2026-01-01T10:00:00Z": dt.datetime(2026, 1, 1, 10),
    "2026-01-01T10:00:00+02": dt.datetime(2026, 1, 1, 8),
    "2026-01-05T10:00:00-05:00": dt.datetime(2026, 1, 5, 15),
    "": None, "2026": None, "10:00:00": None, "01/02/2026": None, "2026-02-30": None,
    "2026-01-01T24:00:00": None, "now": None, "epoch": None, "infinity": None, "never": None,
    "01/05/2026 10:00": None, "2026-01-01T10:00Z": None, "2026-01-05\r": None,
}


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return dict(df.select("v", fn(F.col("v")).alias("x")).collect())


def test_integer_forms(spark):
    assert _apply(spark, INTEGERS, parse_integer) == INTEGERS


def test_decimal_forms(spark):
    assert _apply(spark, DECIMALS, parse_decimal) == DECIMALS


def test_positive_is_decided_before_rounding(spark):
    got = _apply(spark, ["0.004", "-0.004", "0", "+0.0", "1e-30", "x", "-1"], is_positive_number)
    assert got == {"0.004": True, "-0.004": False, "0": False, "+0.0": False, "1e-30": True,
                   "x": None, "-1": False}


def test_timestamp_forms(spark):
    assert _apply(spark, TIMESTAMPS, parse_timestamp) == TIMESTAMPS


def test_strip_takes_every_kind_of_whitespace(spark):
    got = _apply(spark, ["\t a b \r", "\u3000x\u00a0", "\ufeffy", " "], strip_whitespace)
    assert got == {"\t a b \r": "a b", "\u3000x\u00a0": "x", "\ufeffy": "\ufeffy", " ": ""}


def test_file_dates(spark):
    got = _apply(
        spark,
        ["sales_day_1.csv", "sales_day_0.csv", "sales_day_03.csv", "sales_day_12.CSV", "returns_5.csv"],
        file_date,
    )
    assert got == {
        "sales_day_1.csv": dt.date(2026, 1, 1), "sales_day_0.csv": dt.date(2025, 12, 31),
        "sales_day_03.csv": dt.date(2026, 1, 3), "sales_day_12.CSV": None, "returns_5.csv": None,
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_line_has_one_fate(spark, scale):
    from tillflow.operators.dedup import line_fates

    b = FeedBatch.from_folder(spark, scale_dir(scale))
    fates = dict(line_fates(b.checked, b.latest).groupBy("fate").count().collect())
    recon = b.reconciliation().first()
    assert fates.get("LOADED", 0) == recon.clean_loaded
    assert fates.get("REJECTED", 0) == recon.error_total
    assert fates.get("SUPERSEDED", 0) == recon.duplicates_removed
    assert sum(fates.values()) == recon.raw_total == b.data_lines.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm_and_partition_their_windows(spark):
    b = FeedBatch.from_folder(spark, scale_dir("sf0.001"))
    for df in (b.data_lines, b.checked, b.latest, b.counts, b.reconciliation()):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition(" in line:
                assert "], [" in line and "], [], [" not in line


def test_header_check_reads_only_line_one(spark):
    b = FeedBatch.from_folder(spark, scale_dir("sf0.001"))
    plan = _plan(b.headers)
    assert "EqualTo(line_no,1)" in plan


def test_sql_functions_match_the_column_helpers(spark):
    from tillflow.plans.sql_surface import register_functions

    register_functions(spark)
    df = spark.createDataFrame([(v,) for v in TIMESTAMPS], "v string")
    df.createOrReplaceTempView("edge_texts")
    got = spark.sql(
        "SELECT v, try_sale_int(v) AS i, try_sale_decimal(v) AS d, try_sale_timestamp(v) AS ts FROM edge_texts"
    )
    want = df.select("v", parse_integer("v").alias("i"), parse_decimal("v").alias("d"),
                     parse_timestamp("v").alias("ts"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan


def test_report_views(spark, tmp_path):
    from tillflow.plans.sql_surface import register_views
    from tillflow.plans.warehouse import Warehouse

    register_views(spark, Warehouse(spark, str(tmp_path / "wh")))
    row = spark.sql("SELECT * FROM reconciliation").first()
    assert tuple(row) == (0, 0, 0, 0, 0)


def test_routing_in_pieces_equals_one_broadcast(spark):
    from tillflow.operators.files import list_feed_files, route_files

    folder = scale_dir("sf0.001")
    files = list_feed_files(spark.read.parquet(f"{folder}/feed_files.parquet"))
    registry = spark.read.parquet(f"{folder}/feed_registry.parquet")
    one = route_files(files, registry)
    pieces = route_files(files, registry, broadcast_rows=1)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, pieces.collect()))


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    import datetime as dt

    from tillflow.operators.dedup import merge_newer_wins
    from tillflow.plans.analytics import sample_per_group

    b = FeedBatch.from_folder(spark, scale_dir("sf0.001"))
    fact = spark.read.parquet(f"{scale_dir('sf0.001')}/sales_fact.parquet")
    for df in (b.latest, merge_newer_wins(fact, b.valid, dt.datetime(2026, 2, 1))):
        assert "partial_min" in _plan(df)
    q = spark.read.parquet(f"{scale_dir('sf0.001')}/quarantine_log.parquet")
    plan = _plan(sample_per_group(q, "error_reason", 20, seed=1))
    assert "WindowGroupLimit" in plan and "Partial" in plan
