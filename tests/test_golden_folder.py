"""End-to-end loads of small landing folders written by the tests.

The files below are made up for these tests: two daily sales files that
exercise every rejection reason, every dedup tie and a late row, a file
with swapped header columns, a header-only file, an unknown feed and a
text file. Expected results follow the load's rules.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.operators.reports import reconciliation_totals, store_daily_summary
from tillflow.plans.warehouse import LoadStopped, Warehouse, load
from tillflow.sources.landing import lines_of, list_landing

HEADER = "transaction_id,timestamp,store_id,sku,sku_name,quantity,price"
DAY1 = [
    HEADER,
    "T01,2026-01-01T09:00:00,S1,A,mug,2,10.00",
    " T02 ,2026-01-01T10:00:00, S1 , B , desk lamp ,1,1.005",
    "",
    "T03,2026-01-01T12:00:00,S2,A,mug,3,11.00",
    "T03,2026-01-01T11:00:00,S2,A,mug,1,10.00",
    "T04,2026-01-01T23:30:00-05:00,S2,A,mug,1,10.00",
    "T05,2026-01-01T13:00:00,,,mug,1,0.004",
    ",never,S1,A,,0,x",
    "T06,2026-02-30T00:00:00,S1,A,mug,1,10.00",
    "T07,2026-01-01T14:00:00,S1," + "X" * 51 + ",mug,1,10.00",
    "T08,2026-01-01T14:00:00,S1,A, ,1,10.00",
    "T09,2026-01-01T14:00:00,S1,A,mug,2.5,10.00",
    "T10,2026-01-01T14:00:00,S1,A,mug,1,",
    'T11,2026-01-01T14:00:00,S1,A,"mug, large",1,10.00',
    "T12,2026-01-01",
]
DAY2 = [
    HEADER,
    "T01,2026-01-02T01:00:00,S2,A,mug,4,12.00",
    "T02,2026-01-01T10:00:00,S9,B,desk lamp,9,9.00",
    "T03,2026-01-01T08:00:00,S9,A,mug,9,9.00",
    "T04,2026-01-02T09:00:00,S9,A,mug,1,-1",
    "T13,2026-01-01T20:00:00,S1,A,mug,2,5.50",
]
RUN = dt.datetime(2026, 2, 1, 12, 0, 0)


def write_file(folder, name, lines, ending="\r\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + ending for line in lines))
    return path


@pytest.fixture()
def golden(tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    write_file(land, "sales_day_1.csv", DAY1)
    write_file(land, "sales_day_2.csv", DAY2)
    swapped = "transaction_id,timestamp,store_id,sku,sku_name,price,quantity"
    write_file(land, "sales_day_3.csv", [swapped, "T20,2026-01-03T10:00:00,S1,A,mug,1,2"])
    write_file(land, "sales_day_4.csv", [HEADER])
    write_file(land, "returns_1.csv", ["return_id,amount", "R1,5"])
    write_file(land, "notes.txt", ["resend day 3"])
    return land, tmp_path


def run_load(spark, land, wh, run_time=RUN, **kw):
    return load(wh, list_landing(spark, str(land)), lines_of(spark), run_time, **kw)


def base(df, col="source_file"):
    return df.withColumn(col, F.substring_index(col, "/", -1))


def test_golden_folder_load(spark, golden):
    land, tmp = golden
    wh = Warehouse(spark, str(tmp / "wh"))
    result = run_load(spark, land, wh)

    q = base(wh.quarantine()).select("source_file", "line_no", "error_reason").collect()
    assert sorted(tuple(r) for r in q) == sorted([
        ("sales_day_1.csv", 7, "NULL_TRANSACTION_ID"),
        ("sales_day_1.csv", 8, "INVALID_TIMESTAMP"),
        ("sales_day_1.csv", 9, "SKU_TOO_LONG"),
        ("sales_day_1.csv", 10, "NULL_SKU_NAME"),
        ("sales_day_1.csv", 11, "INVALID_QUANTITY"),
        ("sales_day_1.csv", 12, "INVALID_PRICE"),
        ("sales_day_1.csv", 13, "COLUMN_COUNT_MISMATCH(8 cols, expected 7)"),
        ("sales_day_1.csv", 14, "COLUMN_COUNT_MISMATCH(2 cols, expected 7)"),
        ("sales_day_2.csv", 4, "INVALID_PRICE"),
    ])

    fact = base(wh.fact()).select(
        "transaction_id", "timestamp", "business_date", "store_id", "sku", "sku_name",
        "quantity", "price", "source_file",
    ).collect()
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    assert sorted(tuple(r) for r in fact) == [
        ("T01", dt.datetime(2026, 1, 2, 1, 0), d2, "S2", "A", "MUG", 4, Decimal("12.00"), "sales_day_2.csv"),
        ("T02", dt.datetime(2026, 1, 1, 10, 0), d1, "S1", "B", "DESK LAMP", 1, Decimal("1.01"), "sales_day_1.csv"),
        ("T03", dt.datetime(2026, 1, 1, 12, 0), d1, "S2", "A", "MUG", 3, Decimal("11.00"), "sales_day_1.csv"),
        ("T04", dt.datetime(2026, 1, 2, 4, 30), d2, "S2", "A", "MUG", 1, Decimal("10.00"), "sales_day_1.csv"),
        ("T05", dt.datetime(2026, 1, 1, 13, 0), d1, "", "", "MUG", 1, Decimal("0.00"), "sales_day_1.csv"),
        ("T13", dt.datetime(2026, 1, 1, 20, 0), d1, "S1", "A", "MUG", 2, Decimal("5.50"), "sales_day_2.csv"),
    ]

    runs = base(wh.run_counts()).select(
        "source_file", "raw_count", "valid_count", "error_count", "duplicate_count", "late_record_count"
    ).collect()
    assert sorted(tuple(r) for r in runs) == [
        ("sales_day_1.csv", 14, 6, 8, 1, 1),
        ("sales_day_2.csv", 5, 4, 1, 0, 3),
        ("sales_day_4.csv", 0, 0, 0, 0, 0),
    ]
    totals = reconciliation_totals(wh.run_counts(), wh.fact()).collect()[0]
    assert tuple(totals) == (19, 6, 9, 4, 4)

    summary = store_daily_summary(wh.fact()).collect()
    assert [tuple(r) for r in summary] == [
        ("", d1, Decimal("0.00"), 1, 1),
        ("S1", d1, Decimal("12.01"), 2, 3),
        ("S2", d1, Decimal("33.00"), 1, 3),
        ("S2", d2, Decimal("58.00"), 2, 5),
    ]

    ledger = {r.file_name: r for r in wh.ledger().collect()}
    assert set(ledger) == {"sales_day_1.csv", "sales_day_2.csv", "sales_day_3.csv", "sales_day_4.csv"}
    assert ledger["sales_day_3.csv"].status == "FAILED"
    assert ledger["sales_day_3.csv"].row_count == 0
    assert 0 < len(ledger["sales_day_3.csv"].error_message) <= 300
    assert ledger["sales_day_1.csv"].status == "SUCCESS" and ledger["sales_day_1.csv"].row_count == 14
    assert ledger["sales_day_4.csv"].status == "SUCCESS" and ledger["sales_day_4.csv"].row_count == 0

    outcomes = dict(base(result.outcomes, "file_path").select("file_path", "outcome").collect())
    assert outcomes == {
        "sales_day_1.csv": "LOADED", "sales_day_2.csv": "LOADED", "sales_day_3.csv": "FAILED",
        "sales_day_4.csv": "LOADED", "returns_1.csv": "UNKNOWN_FEED", "notes.txt": "NOT_LISTED",
    }


def _tables(wh):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    fact = wh.fact().drop("processed_at")
    quarantine = wh.quarantine().drop("quarantined_at")
    runs = wh.run_counts().drop("run_at")
    ledger = wh.ledger().drop("started_at", "ingested_at")
    return rows(fact), rows(quarantine), rows(runs), rows(ledger)


def test_rerun_changes_nothing(spark, golden):
    land, tmp = golden
    wh = Warehouse(spark, str(tmp / "wh"))
    run_load(spark, land, wh)
    before = _tables(wh)
    second = run_load(spark, land, wh, run_time=RUN + dt.timedelta(hours=1))
    outcomes = dict(base(second.outcomes, "file_path").select("file_path", "outcome").collect())
    assert outcomes["sales_day_1.csv"] == "SKIPPED_LOADED"
    assert outcomes["sales_day_3.csv"] == "FAILED"
    assert _tables(wh) == before


def test_resized_file_reloads_and_counts_again(spark, golden):
    land, tmp = golden
    wh = Warehouse(spark, str(tmp / "wh"))
    run_load(spark, land, wh)
    write_file(land, "sales_day_2.csv", DAY2 + ["T14,2026-01-02T10:00:00,S1,A,mug,1,3.00"])
    run_load(spark, land, wh, run_time=RUN + dt.timedelta(hours=1))
    runs = base(wh.run_counts()).filter(F.col("source_file") == "sales_day_2.csv").select(
        "raw_count", "valid_count", "error_count", "duplicate_count", "late_record_count"
    ).collect()
    assert sorted(tuple(r) for r in runs) == [(5, 4, 1, 0, 3), (6, 5, 1, 0, 3)]
    assert tuple(reconciliation_totals(wh.run_counts(), wh.fact()).collect()[0]) == (25, 7, 10, 8, 7)


@pytest.mark.parametrize("step", ["start", "staging", "fact", "run_counts", "final"])
def test_stopped_run_then_rerun_equals_one_run(spark, golden, step):
    land, tmp = golden
    straight = Warehouse(spark, str(tmp / "straight"))
    run_load(spark, land, straight)
    wh = Warehouse(spark, str(tmp / "stopped"))
    with pytest.raises(LoadStopped):
        run_load(spark, land, wh, stop_after=step)
    assert wh.fact().count() == 0
    run_load(spark, land, wh, run_time=RUN + dt.timedelta(hours=1))
    assert _tables(wh) == _tables(straight)


def test_day_ten_sorts_before_day_two_on_ties(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    write_file(land, "sales_day_2.csv", [HEADER, "T1,2026-01-02T10:00:00,S2,A,mug,1,1.00"])
    write_file(land, "sales_day_10.csv", [HEADER, "T1,2026-01-02T10:00:00,S10,A,mug,1,1.00"])
    write_file(land, "sales_day_3.csv", [
        HEADER, "T2,2026-01-03T10:00:00,SA,A,mug,1,1.00", "T2,2026-01-03T10:00:00,SB,A,mug,1,1.00",
    ])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_load(spark, land, wh)
    stores = dict(wh.fact().select("transaction_id", "store_id").collect())
    assert stores == {"T1": "S10", "T2": "SA"}


def test_later_file_moves_a_sale(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    write_file(land, "sales_day_1.csv", DAY1)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_load(spark, land, wh)
    assert wh.fact().filter("transaction_id = 'T01'").select("store_id").first()[0] == "S1"
    write_file(land, "sales_day_2.csv", DAY2)
    run_load(spark, land, wh, run_time=RUN + dt.timedelta(hours=1))
    row = wh.fact().filter("transaction_id = 'T01'").first()
    assert (row.store_id, row.business_date) == ("S2", dt.date(2026, 1, 2))


def test_bad_bytes_fail_only_their_file(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    write_file(land, "sales_day_1.csv", [HEADER, "T1,2026-01-01T10:00:00,S1,A,mug,1,1.00"])
    with open(land / "sales_day_2.csv", "wb") as f:
        # Deliberately corrupted bytes, made up for this test.
        f.write((HEADER + "\r\nT2,2026-01-02T10:00:00,S1,A,mu\xff\xfeg,1,1.00\r\n").encode("latin-1"))
    write_file(land, "sales_day_3.csv", ["\ufeff" + HEADER, "T3,2026-01-03T10:00:00,S1,A,mug,1,1.00"])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_load(spark, land, wh)
    status = dict(wh.ledger().select("file_name", "status").collect())
    assert status == {"sales_day_1.csv": "SUCCESS", "sales_day_2.csv": "FAILED", "sales_day_3.csv": "SUCCESS"}
    assert sorted(r[0] for r in wh.fact().select("transaction_id").collect()) == ["T1", "T3"]


def test_empty_warehouse_reconciles_to_zeros(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert tuple(reconciliation_totals(wh.run_counts(), wh.fact()).collect()[0]) == (0, 0, 0, 0, 0)


def test_long_file_numbers_lines_across_blocks(spark, tmp_path):
    from tillflow.operators.staging import number_data_lines

    rows = [("f", 1, HEADER)] + [("f", i, "x" if i % 7 else "  ") for i in range(2, 300)]
    rows += [("f", 5, "x")]  # a repeated copy of line 5
    lines = spark.createDataFrame(rows, "file_path string, line_no int, raw_line string")
    got = number_data_lines(lines, None, block_lines=16).orderBy("line_no").collect()
    kept = [i for i in range(2, 300) if i % 7]
    assert [r.line_no for r in got] == list(range(1, len(kept) + 1))


def test_file_split_into_many_parts_keeps_its_line_numbers(spark, tmp_path):
    from tillflow.sources.landing import read_landing_lines

    land = tmp_path / "landing"
    land.mkdir()
    lines = [HEADER] + [f"T{i},2026-01-01T10:00:00,S1,A,mug,1,1.00" for i in range(1, 3001)]
    lines[1500] = ""
    path = write_file(land, "sales_day_1.csv", lines)
    write_file(land, "sales_day_2.csv", [HEADER, "T9,2026-01-02T10:00:00,S1,A,mug,1,1.00"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        splits = spark.read.text(path).rdd.getNumPartitions()
        got = read_landing_lines(spark, [path, str(land / "sales_day_2.csv")])
        rows = got.filter(F.col("file_path").endswith("sales_day_1.csv")).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert splits > 1
    assert [r.line_no for r in rows] == list(range(1, len(lines) + 1))
    assert [r.raw_line for r in rows] == lines
