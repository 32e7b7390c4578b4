"""The dataset manifest against a plain Merkle tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from conftest import spark
from tillflow.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int, received string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The top of a tree over (name, digest), and each leaf's siblings, level by level, as pairs of texts."""
    paths = {name: [] for name, _ in leaves}
    level = [([name], digest) for name, digest in leaves]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 3):
            run = level[i:i + 3]
            for k, (names, _) in enumerate(run):
                for name in names:
                    paths[name].append(("".join(d for _, d in run[:k]), "".join(d for _, d in run[k + 1:])))
            above.append((sum((names for names, _ in run), []), h(*(d for _, d in run))))
        level = above
    return level[0][1], paths


@pytest.mark.parametrize("sizes", [(1,), (4,), (1, 2, 3, 4, 9, 10, 28, 100)])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    sources = [None, "", "a", "B", "é", "b", "z", "aa"]
    places = [s for s, n in zip(sources, sizes) for _ in range(n)]
    rng.shuffle(places)
    rows = [(i * 7, s, rng.choice([None, "en"]), rng.choice([None, i]), rng.choice([None, "", "é", f"one\ntwo {i}"])) for i, s in enumerate(places)]
    frame = spark.createDataFrame([(*r, "x", 1, (r[4] or "").replace("\n", "") if r[0] % 2 else r[4]) for r in rows], SCHEMA)
    found = {r["doc_id"]: r for r in manifest.build_manifest(
        frame, "doc_id", "source", FIELDS, {"text": "received"}
    ).withColumn("siblings", manifest.proof_text(F.col("proof"))).collect()}

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    trees = {s: tree(leaves) for s, leaves in groups.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, above = tree([(s, trees[s][0]) for s in order])
    assert len(found) == len(rows)
    for row in rows:
        got, path = found[row[0]], trees[row[1]][1][row[0]] + above[row[1]]
        assert (got["leaf"], got["subroot"], got["root"]) == (leaf(row), trees[row[1]][0], root)
        assert got["siblings"] == "".join(a + b for a, b in path)
        arrived = (row[4] or "").replace("\n", "") if row[0] % 2 else row[4]
        folded = leaf((*row[:4], arrived))
        for before, after in path:
            folded = h(before, folded, after)
        assert got["folded_root"] == folded and got["verified"] == (arrived == row[4])


def test_manifest_of_repeated_rows_null_keys_and_no_rows(spark):
    rows = [(None, None, None, None, None), (None, "a", None, None, "x"), (3, "a", "en", 1, "y"), (3, "a", "en", 1, "y"), (3, "a", "en", 1, "z")]
    frame = spark.createDataFrame([(*r, "x", 1, "z") for r in rows], SCHEMA)
    found = manifest.build_manifest(frame, "doc_id", "source", FIELDS).collect()
    assert len(found) == 5 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert manifest.build_manifest(frame.limit(0), "doc_id", "source", FIELDS).count() == 0
