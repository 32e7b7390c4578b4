"""Sketch-based and model-based reports checked against exact brute force.

Fact rows here are made up for the tests: one heavy store-day with
thousands of ids, many small groups, repeated SKUs and an injected
revenue spike.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import scale_dir
from tillflow.plans import analytics
from tillflow.schemas import QUARANTINE, SALES_FACT


def fact_rows(spark, n_heavy=6000, seed=3):
    rng = random.Random(seed)
    rows = []
    t0 = dt.datetime(2026, 1, 1, 9)
    for i in range(n_heavy):
        rows.append((f"H{i}", t0, dt.date(2026, 1, 1), "S-HOT", f"SKU{rng.randint(1, 5)}", "X",
                     rng.randint(1, 9), Decimal(rng.randint(100, 9999)) / 100, t0, "f"))
    for s in range(40):
        for d in range(3):
            for i in range(rng.randint(1, 120)):
                rows.append((f"S{s}D{d}N{i}", t0, dt.date(2026, 1, 2 + d), f"S{s}", f"SKU{rng.randint(1, 30)}",
                             "X", rng.randint(1, 9), Decimal(rng.randint(100, 9999)) / 100, t0, "f"))
    return spark.createDataFrame(rows, SALES_FACT)


def test_distinct_estimates_within_bounds(spark):
    fact = fact_rows(spark)
    est = analytics.approx_distinct_transactions(fact)
    exact = fact.groupBy("store_id", "business_date").agg(F.count_distinct("transaction_id").alias("n"))
    rows = est.join(exact, ["store_id", "business_date"], "full_outer").collect()
    assert all(r.est_transactions is not None and r.n is not None for r in rows)
    within5 = 0
    for r in rows:
        err = abs(r.est_transactions - r.n) / r.n
        assert err <= 0.10
        within5 += err <= 0.05
        if r.n <= 100:
            assert r.est_transactions == r.n
    assert within5 >= 0.95 * len(rows)


def test_quantiles_have_bounded_rank_error(spark):
    fact = fact_rows(spark)
    got = {r.store_id: r for r in analytics.approx_revenue_quantiles(fact).collect()}
    revenue = fact.select("store_id", (F.col("price") * F.col("quantity")).alias("rev")).collect()
    by_store = {}
    for r in revenue:
        by_store.setdefault(r.store_id, []).append(r.rev)
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        g = got[store]
        assert g.n_rows == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - tol <= target <= hi + tol


def test_top_skus_match_exact_totals(spark):
    fact = fact_rows(spark)
    got = analytics.top_skus_by_units(fact).collect()
    exact = sorted(
        ((r.sku, r.u) for r in fact.groupBy("sku").agg(F.sum("quantity").alias("u")).collect()),
        key=lambda x: (-x[1], x[0]),
    )[:10]
    assert [(r.rank, r.sku, r.est_units) for r in got] == [
        (i + 1, s, u) for i, (s, u) in enumerate(exact)
    ]


def test_sample_counts_and_membership(spark):
    folder = scale_dir("odd")
    q = spark.read.parquet(f"{folder}/quarantine_log.parquet")
    sample = analytics.sample_per_group(q, "error_reason", 20, seed=11)
    again = analytics.sample_per_group(q, "error_reason", 20, seed=11)
    sizes = dict(q.groupBy("error_reason").count().collect())
    got = dict(sample.groupBy("error_reason").count().collect())
    assert got == {k: min(20, v) for k, v in sizes.items()}
    cols = QUARANTINE.fieldNames()
    assert sample.select(*cols).exceptAll(q.select(*cols)).count() == 0
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))


def test_revenue_spike_is_flagged(spark):
    rows = []
    t0 = dt.datetime(2026, 1, 1, 9)
    for d in range(30):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=d)
        units = 100 if d == 20 else 10 + (d % 3)
        rows.append((f"T{d}", t0, day, "S1", "A", "X", units, Decimal("5.00"), t0, "f"))
    flags = analytics.revenue_anomalies(spark.createDataFrame(rows, SALES_FACT))
    flagged = [r.business_date for r in flags.filter("is_anomaly").collect()]
    assert flagged == [dt.date(2026, 1, 21)]


def test_price_outliers_against_brute_force(spark):
    from tillflow.plans.feed import FeedBatch

    valid = FeedBatch.from_folder(spark, scale_dir("sf0.001")).valid
    got = {(r.source_file, r.line_no) for r in analytics.price_outliers(valid).collect()}
    rows = valid.select("source_file", "line_no", "sku", "price").collect()
    by_sku = {}
    for r in rows:
        by_sku.setdefault(r.sku, []).append(r)
    expected = set()
    for sku, rs in by_sku.items():
        prices = sorted(float(r.price) for r in rs)
        q = lambda p: prices[max(0, min(len(prices) - 1, int(-(-p * len(prices) // 1)) - 1))]
        q1, q3 = q(0.25), q(0.75)
        lo, hi = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
        expected |= {(r.source_file, r.line_no) for r in rs if float(r.price) < lo or float(r.price) > hi}
    assert got == expected
