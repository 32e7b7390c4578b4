"""Files that are gone, unreadable or oddly named do not stop the others."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import spark
from test_dependable_loads import HEADER, clock
from tillflow.plans.warehouse import Warehouse, load
from tillflow.sources.landing import lines_of, list_landing, read_landing_lines

NAMES = ["sales_day_1.csv", "sales_day_2*.csv", "sales_day_3[fix].csv", "sales_day_4.csv", "sales_day_5%20b.csv",
         "sales_day_6{a,b}+ c.csv", "sales_day_7.csv"]


def land(folder):
    folder.mkdir()
    for i, name in enumerate(NAMES):
        with open(folder / name, "w", encoding="utf-8", newline="") as f:
            f.write(f"{HEADER}\r\n\r\nT{i},2026-01-01T10:00:00,S1,A,mug,1,1.00\r\n  \r\nU{i},never,S1,A,mug,1,1.00\r\n")
    return str(folder)


def test_names_are_plain_text_and_missing_files_fail_alone(spark, tmp_path):
    folder = land(tmp_path / "landing")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.register(spark.createDataFrame([(r"^sales_day_\d+.*\.csv$", HEADER, None)], "pattern string, expected_cols string, description string"))
    listed = list_landing(spark, folder).persist()
    assert sorted(r.file_name for r in listed.collect()) == sorted(NAMES)
    os.rename(os.path.join(folder, "sales_day_4.csv"), str(tmp_path / "gone"))
    os.rename(os.path.join(folder, "sales_day_7.csv"), str(tmp_path / "gone too"))
    result = load(wh, listed, lines_of(spark), clock(1))
    outcomes = {os.path.basename(r.file_path): (r.outcome, r.data_lines) for r in result.outcomes.collect()}
    gone = {"sales_day_4.csv", "sales_day_7.csv"}
    assert outcomes == {n: ("FAILED", 0) if n in gone else ("LOADED", 2) for n in NAMES}
    ledger = {r.file_name: r for r in wh.ledger().collect()}
    assert all("could not be read" in ledger[n].error_message for n in gone)
    assert {r.transaction_id for r in wh.fact().collect()} == {f"T{i}" for i, n in enumerate(NAMES) if n not in gone}
    assert {(r.line_no, r.raw_data[0]) for r in wh.quarantine().collect()} == {(2, "U")}
    os.rename(str(tmp_path / "gone"), os.path.join(folder, "sales_day_4.csv"))
    load(wh, list_landing(spark, folder), lines_of(spark), clock(2))
    assert {r.file_name: r.status for r in wh.ledger().collect()}["sales_day_4.csv"] == "SUCCESS"


def test_landing_lines_are_not_moved_to_be_numbered(spark, tmp_path):
    folder = land(tmp_path / "landing")
    lines = read_landing_lines(spark, [os.path.join(folder, n) for n in NAMES])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    # Only the per-split table, which has no text, is dealt out.
    assert plan.count("raw_line") and "SortMergeJoin" not in plan
    counts = lines.groupBy("file_path").agg(F.count("*").alias("n"), F.max("line_no").alias("last")).collect()
    assert [(r.n, r["last"]) for r in counts] == [(5, 5)] * len(NAMES)


def test_a_header_failure_names_the_first_difference(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "sales_day_1.csv").write_text("transaction_id,store_id,timestamp,sku,sku_name,quantity,price\nx\n")
    (folder / "sales_day_2.csv").write_text("transaction_id,timestamp\nx\n")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, list_landing(spark, str(folder)), lines_of(spark), clock(1))
    messages = {r.file_name: r.error_message for r in wh.ledger().collect()}
    assert messages == {"sales_day_1.csv": "header column 2 is 'store_id' where the feed has 'timestamp'",
                        "sales_day_2.csv": "header column 3 is nothing where the feed has 'store_id'"}
