"""The command line loads a landing folder and prints reports."""

from __future__ import annotations

import os

from tillflow.__main__ import main
from tillflow.operators.reports import reconciliation_totals
from tillflow.plans.warehouse import Warehouse

HEADER = "transaction_id,timestamp,store_id,sku,sku_name,quantity,price"


def test_load_then_report(spark, tmp_path, capsys):
    land = tmp_path / "landing"
    land.mkdir()
    with open(os.path.join(land, "sales_day_1.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(HEADER + "\r\nT1,2026-01-01T10:00:00,S1,A,mug,2,3.50\r\nT2,never,S1,A,mug,1,1\r\n")
    wh = str(tmp_path / "wh")
    main(["setup", "--warehouse", wh])
    main(["register", "--warehouse", wh, "^x", "a,b", "--description", "an x"])
    assert {r.pattern[:4]: r.expected_cols for r in Warehouse(spark, wh).registry().collect()} == {"^sal": HEADER, "^x": "a,b"}
    main(["load", "--warehouse", wh, str(land)])
    main(["report", "--warehouse", wh, "store_daily_summary"])
    out = capsys.readouterr().out
    assert "LOADED" in out and "7.00" in out
    totals = reconciliation_totals(Warehouse(spark, wh).run_counts(), Warehouse(spark, wh).fact())
    assert tuple(totals.first()) == (2, 1, 1, 0, 0)
    main(["load", "--warehouse", wh, str(land)])
    assert "SKIPPED_LOADED" in capsys.readouterr().out
