"""Phrase mining against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from conftest import scale_dir, spark
from tillflow.llm import phrases
from tillflow.llm.double_array import DoubleArrayTrie


def plain_phrases(rows, least, top):
    """lang, rank, phrase, a, l, r, n and score from the counts of all phrases."""
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 6):
                counts.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    result = []
    for lang in sizes:
        scored = []
        for p, a in found.items():
            if p[0] == lang and p not in inside:
                cuts = [(counts[p[:k + 1]], counts[(lang, *p[k + 1:])]) for k in range(1, len(p) - 1)]
                score, k = min((1000 * a * sizes[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(p[1:]).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


def made_up_rows():
    rng = random.Random(8)
    words = ["The", "a", "of", "é", "Ünder", "new", "york", "x\x00", "river", "stone"]
    fixed = ["New York  stone", "one two three four five six", "of the\triver", "a a a a a a", "É é"]
    text = lambda: "".join(rng.choice(words + fixed) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
    return [(rng.choice(["en", "fr", None, "und"]), text()) for _ in range(300)] + [("en", None), ("xx", ""), ("xx", " . ")]


@pytest.mark.parametrize("trie_phrases, chunk_words", [(200_000, 500_000), (7, 50)])
def test_phrases_equal_plain_counts(spark, monkeypatch, trie_phrases, chunk_words):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, id int, words string")
    found = phrases.mine_phrases(docs, least=10, top=40).collect()
    assert sorted(tuple(r) for r in found) == plain_phrases(rows, 10, 40)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_phrases_of_the_documents_table(spark):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(scale_dir("sf0.01") + "/documents.parquet").collect()]
    found = phrases.document_phrases(spark, scale_dir("sf0.01")).collect()
    assert len(found) > 0 and sorted(tuple(r) for r in found) == plain_phrases(rows, 100, 2000)


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 10**12 + 7, 10**14 + 3, 10**12 + 9, 10**12 + 11
    table = spark.createDataFrame(
        [("en", 1, [5], "x", l), ("en", 2, [6], "y", r), ("en", 3, [5, 6], "x y", a)], "lang string, id long, words array<long>, phrase string, a long"
    ).withColumn("id", phrases.phrase_id("words"))
    sizes = spark.createDataFrame([("en", n)], "lang string, n long")
    assert phrases.score_phrases(table, sizes).first()["score"] == 1000 * a * n // (l * r)


def test_trie_finds_its_phrases_and_no_others():
    rng = np.random.default_rng(1)
    held = np.unique(rng.integers(-50, 50, (3000, 3)) * 2, axis=0)
    rng.shuffle(held)
    trie = DoubleArrayTrie(held)
    text = np.concatenate([held[:500].ravel(), rng.integers(-110, 110, 5000)])
    rows = {tuple(p): i for i, p in enumerate(held.tolist())}
    want = [rows.get(tuple(text[i:i + 3].tolist()), -1) for i in range(len(text))]
    assert trie.phrases_at(text).tolist() == want and trie.phrases_at(text[:2]).tolist() == [-1, -1]
