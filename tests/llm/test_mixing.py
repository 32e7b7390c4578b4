"""The source mix against targets and times worked out in plain Python."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir, spark
from tillflow.llm import mixing


def plain_targets(sizes, weights, most):
    """Raise a common share until all words are given out, by bisection."""
    low, high = 0.0, 1e9
    for _ in range(200):
        share = (low + high) / 2
        given = sum(min(most * n, share * w) for n, w in zip(sizes, weights))
        low, high = (share, high) if given < sum(sizes) else (low, share)
    return [min(most * n, low * w) for n, w in zip(sizes, weights)]


def mix_of(spark, texts, schedules, **more):
    docs = spark.createDataFrame([(i, s, t, 1, "x") for i, (s, t) in enumerate(texts)], "doc_id long, source string, text string, size int, uses string")
    plan = spark.createDataFrame(list(schedules.items()), "source string, schedule array<double>")
    return docs, plan, mixing.mix_sources(docs, plan, **more)


def test_targets_limits_and_times(spark):
    rng = random.Random(2)
    counts = {"big": 600, "mid": 120, "tiny": 4, None: 30, "none": 2}
    texts = [(s, " \t\n".join(["w"] * rng.randint(1, 40)) if s != "none" else rng.choice(["", None])) for s, n in counts.items() for _ in range(n)]
    rng.shuffle(texts)
    schedules = {"big": [1.0, 1.0], "mid": [0.0, 4.0], "tiny": [5.0, 5.0, 5.0], None: [3.0, 1.0, 0.0], "none": [1.0, 1.0]}
    docs, plan, mix = mix_of(spark, texts, schedules)
    rows = mix.collect()
    size = {s: sum(len((t or "").split()) for of, t in texts if of == s) for s in counts}
    want = dict(zip(counts, plain_targets([size[s] for s in counts], [1, 2, 5, 1.25, 1], 3)))
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for s in counts:
        own = [r for r in rows if r["source"] == s]
        assert {r["source_size"] for r in own} == {size[s]} and own[0]["target"] == pytest.approx(want[s], rel=1e-6)
        assert abs(sum(r["taken"] for r in own) - want[s]) <= 1
        assert all(r["taken"] == sum(u["words"] for u in r["uses"]) <= 3 * r["size"] for r in own)
    first = [r["uses"][0]["time"] for r in rows if r["uses"]]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1
    # By half time, a weight that grows from nothing has asked for a quarter of its words.
    steps = mixing.training_order(mix).collect()
    part = lambda s, until: sum(r["words"] for r in steps if r["source"] == s and r["time"] < until) / want[s]
    assert part("mid", 0.5) == pytest.approx(0.25, abs=0.03) and part("big", 0.5) == pytest.approx(0.5, abs=0.03)
    assert part(None, 0.5) == pytest.approx(0.8, abs=0.06)
    again = mixing.mix_sources(docs.repartition(7), plan, blocks=5).collect()
    assert again == rows


def test_no_documents_and_one_source_without_words(spark):
    docs, plan, _ = mix_of(spark, [("a", ""), ("a", None)], {"a": [1.0, 1.0]})
    assert [r["taken"] for r in mixing.mix_sources(docs, plan).collect()] == [0, 0]
    assert mixing.mix_sources(docs.limit(0), plan).count() == 0


def test_mix_of_the_documents_table(spark):
    folder = scale_dir("sf0.001")
    rows = mixing.document_mix(spark, folder).collect()
    texts = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) for i, d in texts.items()}
    sizes = {}
    for r in rows:
        sizes[texts[r["doc_id"]]["source"]] = r["source_size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = dict(zip(names, plain_targets([sizes[s] for s in names], [i % 3 + 1 for i in range(len(names))], 3)))
    assert all(r["target"] == pytest.approx(want[texts[r["doc_id"]]["source"]], rel=1e-6) for r in rows)


def test_mix_runs_without_python_workers(spark):
    plan = mixing.document_mix(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
