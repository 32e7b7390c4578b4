"""Main-text extraction with a tree-structured graphical model.

Every block element of a page is main text or not. A block's features speak
for either, and a potential between parent and child carries what is known
about one to the other. Messages passed up the tree and down again give each
block's exact probability; the blocks at one half or more make up the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.common import id_and_text, map_texts, read
from tillflow.llm.example_pages import example_pages
from tillflow.llm.page_tree import Block, PageTree, features

PAIRS = ((0, 0), (0, 1), (1, 0), (1, 1))


def sum_product(
    parents: list[int], odds: list[float], pair: dict[tuple[int, int], float]
) -> tuple[list[float], dict[tuple[int, int], float]]:
    """Each node's probability of state 1, and how often each (parent, child) pair of states is expected.

    ``parents`` names earlier nodes (-1 at the root), ``odds`` are the nodes' own odds for state 1.
    """
    n = len(parents)
    up = [(1 / (1 + o), o / (1 + o)) for o in odds]
    sent = [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        zero, one = up[i]
        a, b = pair[0, 0] * zero + pair[0, 1] * one, pair[1, 0] * zero + pair[1, 1] * one
        sent[i] = (a / (a + b), b / (a + b))
        zero, one = up[parents[i]]
        zero, one = zero * sent[i][0], one * sent[i][1]
        up[parents[i]] = (zero / (zero + one), one / (zero + one))
    belief, expected = [up[0]] * n, dict.fromkeys(PAIRS, 0.0)
    for i in range(1, n):
        rest = [belief[parents[i]][x] / max(sent[i][x], 1e-300) for x in (0, 1)]
        joint = {(x, y): rest[x] * pair[x, y] * up[i][y] for x, y in PAIRS}
        total = sum(joint.values())
        for states in PAIRS:
            expected[states] += joint[states] / total
        belief[i] = ((joint[0, 0] + joint[1, 0]) / total, (joint[0, 1] + joint[1, 1]) / total)
    return [one for _, one in belief], expected


@dataclass
class MainTextModel:
    """Weights of block features, and the potentials between parent and child."""

    weights: dict[str, float]
    pair: dict[tuple[int, int], float]

    def probabilities(self, blocks: list[Block]) -> list[float]:
        odds = [exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in features(b))))) for b in blocks]
        return sum_product([b.parent for b in blocks], odds, self.pair)[0]

    def extract(self, html: str) -> str:
        """The main text: blocks in page order, joined by line breaks."""
        page = PageTree(html)
        main = self.probabilities(page.blocks)
        return "\n".join(text for block, text in page.texts if main[block] >= 0.5)


def train_main_text(pages: list[str], steps: int = 60, rate: float = 1.0, l2: float = 0.002) -> MainTextModel:
    """Fit the model to pages labelled with ``data-main`` by ascent on the labels' likelihood.

    An element without a label takes its parent's; the page itself is no main text.
    """
    trees = []
    for html in pages:
        blocks = PageTree(html).blocks
        for block in blocks:
            if block.label is None:
                block.label = blocks[block.parent].label if block.parent >= 0 else 0
        trees.append((blocks, [features(b) for b in blocks]))
    weights: dict[str, float] = {}
    strength = dict.fromkeys(PAIRS, 0.0)
    squares: dict = {}
    for _ in range(steps):
        slope: dict = {}
        pair = {k: exp(v) for k, v in strength.items()}
        for blocks, found in trees:
            odds = [exp(max(-30.0, min(30.0, sum(weights.get(f, 0.0) for f in fs)))) for fs in found]
            main, expected = sum_product([b.parent for b in blocks], odds, pair)
            for block, fs, p in zip(blocks, found, main):
                for f in fs:
                    slope[f] = slope.get(f, 0.0) + block.label - p
                if block.parent >= 0:
                    states = blocks[block.parent].label, block.label
                    slope[states] = slope.get(states, 0.0) + 1
            for states, times in expected.items():
                slope[states] = slope.get(states, 0.0) - times
        for name, g in slope.items():
            values = strength if name in strength else weights
            g = g / len(trees) - l2 * values.get(name, 0.0)
            squares[name] = squares.get(name, 1e-8) + g * g
            values[name] = values.get(name, 0.0) + rate * g / squares[name] ** 0.5
    return MainTextModel(weights, {k: exp(v) for k, v in strength.items()})


def extract_main_text(
    pages: DataFrame, model: MainTextModel, id_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Per row: doc_id (the page's id) and text; empty for a null or empty page, or one without main text."""
    return map_texts(
        id_and_text(pages, id_col, html_col), "text string",
        lambda: lambda texts: {"text": [model.extract(t) for t in texts]},
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, folder, "pages").withColumn("page", F.struct("page_id", "url"))
    found = extract_main_text(pages, train_main_text(example_pages()), id_col="page")
    return found.select("doc_id.page_id", "doc_id.url", "text", F.char_length("text").cast("long").alias("n_chars"))
