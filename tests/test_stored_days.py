"""Loads write only the days they change, and their changes rebuild what readers need."""

from __future__ import annotations

import datetime as dt
import os

from conftest import spark
from test_dependable_loads import HEADER, clock, delivery
from tillflow.operators.reports import store_daily_summary
from tillflow.plans.warehouse import Warehouse, load
from tillflow.schemas import FACT_CHANGES


def sale(key, day, store="S1", hour=10, price="3.50", quantity=2):
    return f"{key},2026-01-{day:02d}T{hour}:00:00,{store},A,mug,{quantity},{price}"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def day_files(wh):
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(wh.path("fact")) for f in names}


def test_a_load_leaves_other_days_in_place_and_finds_moved_sales(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, *delivery(spark, sales_day_1=[HEADER] + [sale(f"T{d}", d) for d in range(1, 6)]), clock(1))
    before = day_files(wh)
    load(wh, *delivery(spark, sales_day_2=[HEADER, sale("T2", 4, "S2", 11), sale("T9", 4), sale("T5", 5, "S9", 9)]), clock(2))
    assert {k: v for k, v in day_files(wh).items() if k in before} == before
    assert set(wh.fact_days()) == {dt.date(2026, 1, d) for d in range(1, 6)}
    assert {d.day for d, run in wh.fact_days().items() if run == 2} == {2, 4}
    stored = {r.transaction_id: (r.business_date.day, r.store_id) for r in wh.fact().collect()}
    assert stored == {"T1": (1, "S1"), "T2": (4, "S2"), "T3": (3, "S1"), "T4": (4, "S1"), "T5": (5, "S1"), "T9": (4, "S1")}
    assert rows(wh.fact([dt.date(2026, 1, 2)])) == []


def test_late_sales_do_not_rewrite_their_day(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load(wh, *delivery(spark, sales_day_1=[HEADER] + [sale(f"T{i}", 1 + i % 2) for i in range(20)]), clock(1))
    load(wh, *delivery(spark, sales_day_2=[HEADER, sale("L1", 1), sale("T2", 2, hour=11), sale("T3", 2, hour="09")]), clock(2))
    changes = wh._read_batches("fact", FACT_CHANGES, [2])
    assert sorted((r.change, r.transaction_id) for r in changes.collect()) == [("ADDED", "L1"), ("ADDED", "T2"), ("REMOVED", "T2")]
    # T2 comes back to the day that it left.
    load(wh, *delivery(spark, sales_day_3=[HEADER, sale("T2", 1, hour="09"), sale("T2", 3, hour="09")]), clock(3))
    load(wh, *delivery(spark, sales_day_4=[HEADER, sale("T2", 3, hour=12)]), clock(4))
    before = rows(wh.fact())
    assert len(before) == 21 and [r.business_date.day for r in wh.fact().where("transaction_id = 'T2'").collect()] == [3]
    # Once too many removals have gathered, the days with the most are written whole.
    monkeypatch.setattr("tillflow.plans.warehouse.BROADCAST_IDS", 3)
    assert wh.removed_sales() == 3
    load(wh, *delivery(spark, sales_day_5=[HEADER, sale("T4", 1, hour=12)]), clock(5))
    assert wh.removed_sales() == 1 == wh.removals().count() and wh.day_runs()[dt.date(2026, 1, 1)] == [5]
    assert [r for r in rows(wh.fact()) if r[0] != "T4"] == [r for r in before if r[0] != "T4"]


def test_a_day_that_many_runs_added_to_is_written_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillflow.plans.warehouse.DAY_RUNS", 3)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for i in range(1, 4):
        load(wh, *delivery(spark, **{f"sales_day_{i}": [HEADER, sale(f"T{i}", 1), sale(f"U{i}", 1 + i)]}), clock(i))
    assert wh.day_runs()[dt.date(2026, 1, 1)] == [3]
    assert sorted(r.transaction_id for r in wh.fact().collect()) == ["T1", "T2", "T3", "U1", "U2", "U3"]
