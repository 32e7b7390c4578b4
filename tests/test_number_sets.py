"""Bitmaps tell lines and stored sales apart exactly as joins would, without moving whole rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from test_dependable_loads import HEADER, clock, delivery
from test_stored_days import rows, sale
from tillflow.operators import number_sets
from tillflow.plans import load_jobs, warehouse
from tillflow.plans.warehouse import Warehouse, load


@pytest.mark.parametrize("most_bytes", [number_sets.BROADCAST_BYTES, 0])
def test_a_set_holds_its_own_numbers_and_no_others(spark, tmp_path, monkeypatch, most_bytes):
    monkeypatch.setattr(number_sets, "BROADCAST_BYTES", most_bytes)
    numbers = spark.range(1, 70_001).select((F.col("id") % 3).cast("string").alias("file"), F.col("id").alias("line"))
    chosen = (F.col("file") == "1") & (F.col("line") % 7 == 1) | (F.col("line").isin(32_768, 32_769, 65_537))
    number_sets.number_sets(numbers.where(chosen), "line", ("file",)).write.parquet(str(tmp_path / "sets"))
    marked = number_sets.mark_members(numbers, F.col("line"), spark.read.parquet(str(tmp_path / "sets")), ("file",))
    assert marked.count() == 70_000
    assert marked.where(F.col("member") != chosen).count() == 0


def test_a_load_moves_no_whole_lines_to_find_the_newest(spark, tmp_path, monkeypatch):
    written = {}
    write = Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda wh, df, table, *rest: (written.setdefault(table, df), write(wh, df, table, *rest))[1])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, *delivery(spark, sales_day_1=[HEADER, sale("T1", 1), sale("T1", 1, hour=12), sale("T2", 2)]), clock(1))
    plan = written["fact"]._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan and "REBALANCE" not in plan and "REPARTITION" not in plan
    assert {(r.transaction_id, r.timestamp.hour) for r in wh.fact().collect()} == {("T1", 12), ("T2", 10)}


def test_accepted_files_are_found_once(spark, tmp_path, monkeypatch):
    wh, taken, process = Warehouse(spark, str(tmp_path / "wh")), [], load_jobs.process_staged
    monkeypatch.setattr(load_jobs, "open_warehouse", lambda *_: (wh, *delivery(spark, sales_day_1=[HEADER, sale("T1", 1)])))
    monkeypatch.setattr(load_jobs, "process_staged", lambda w, b, lines, ok, at: (taken.append(ok), process(w, b, lines, ok, at))[1])
    assert [r.valid_count for r in load_jobs.process_staged_lines_job(spark, "").collect()] == [1]
    # They are read back from where they were stored, not worked out from the lines again.
    assert taken[0].inputFiles() and all("/files/batch_id=" in f for f in taken[0].inputFiles())
