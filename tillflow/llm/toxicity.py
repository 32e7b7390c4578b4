"""Toxicity by multiple-instance learning.

A document is a bag of sentences and only the bag carries a label. Every
sentence gets a probability of being offensive, and the document's is their
noisy-or: ``1 - product(1 - p_sentence)``. Training on document labels thereby
finds out which sentences offend, and scoring a document also locates them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.common import bounded_sample, held_out, id_and_text, map_texts, read

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
PREFIXES = (4, 5, 6, 7)


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which catch inflected and compound forms."""
    return [f"{word}$", *(word[:n] for n in PREFIXES if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Feature weights, a bias, and a weight for the log of the number of sentences."""

    weights: dict[str, float]
    bias: float
    size_weight: float
    word_scores: dict[str, float] = field(default_factory=dict, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"word_scores": {}}

    def word_score(self, word: str) -> float:
        score = self.word_scores.get(word)
        if score is None:
            if len(self.word_scores) >= 500_000:
                self.word_scores.clear()
            score = sum(self.weights.get(f, 0.0) for f in word_features(word))
            self.word_scores[word] = score
        return score

    def sentence_logits(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Code-point spans of the sentences and their logits; an empty text has one, empty, sentence."""
        lowered = text.lower()
        spans = [m.span() for m in SENTENCE.finditer(lowered)] or [(0, 0)]
        sums = [sum(map(self.word_score, set(WORD.findall(lowered, a, b)))) for a, b in spans]
        if len(lowered) != len(text):  # a capital I with a dot becomes two code points
            spans = [m.span() for m in SENTENCE.finditer(text)] or [(0, 0)]
        return spans, np.array(sums) + self.bias + self.size_weight * np.log(len(spans))

    def judge(self, text: str, threshold: float) -> tuple[float, list[tuple[int, int, float]]]:
        """The noisy-or of the sentences' probabilities, and start, end and probability of those from ``threshold`` on."""
        spans, logits = self.sentence_logits(text)
        each = np.exp(-np.logaddexp(0, -logits))
        found = [(*spans[k], float(each[k])) for k in np.flatnonzero(each >= threshold)]
        return float(-np.expm1(-np.logaddexp(0, logits).sum())), found

    def score(self, text: str) -> float:
        return self.judge(text, 1.0)[0]


def choose_features(texts: list[str], labels: np.ndarray, most: int) -> list[str]:
    """The features whose document frequency differs most between the classes, in standard errors."""
    seen, toxic = Counter(), Counter()
    for text, label in zip(texts, labels):
        found = {f for w in set(WORD.findall(text.lower())) for f in word_features(w)}
        seen.update(found)
        if label:
            toxic.update(found)
    names = [f for f, n in seen.items() if n >= 3]
    n = np.array([seen[f] for f in names], dtype=float)
    k = np.array([toxic[f] for f in names], dtype=float)
    rate = labels.mean()
    z = np.abs(k - n * rate) / np.sqrt(n * rate * (1 - rate) + 1e-9)
    order = np.lexsort((np.array(names, dtype=object).astype(str), -z)) if names else []
    return [names[i] for i in order[:most] if z[i] > 2.5]


def fit_toxicity(
    texts: list[str], labels: list[int], max_features: int = 3000, steps: int = 400, l2: float = 0.02
) -> ToxicityModel:
    """Fit the sentence model to document labels by gradient descent on the noisy-or likelihood.

    With labels of one class only, the model returns that class's (smoothed) rate for every text.
    """
    y = np.array(labels, dtype=float)
    rate = (y.sum() + 0.5) / (len(y) + 1.0)
    if len(set(labels)) < 2:
        return ToxicityModel({}, float(np.log(rate / (1 - rate))), -1.0)
    features = {f: i for i, f in enumerate(choose_features(texts, y, max_features))}
    known: dict[str, list[int]] = {}
    cells_row, cells_col, bag, sizes = [], [], [], []
    sentence = 0
    for doc, text in enumerate(texts):
        parts = SENTENCE.findall(text.lower()) or [""]
        for part in parts:
            found = set()
            for w in set(WORD.findall(part)):
                if w not in known:
                    known[w] = [features[f] for f in word_features(w) if f in features]
                found.update((w, c) for c in known[w])
            cells_col.extend(c for _, c in found)
            cells_row.extend([sentence] * len(found))
            bag.append(doc)
            sizes.append(len(parts))
            sentence += 1
    row, col = np.array(cells_row, dtype=np.int64), np.array(cells_col, dtype=np.int64)
    bag_of, size = np.array(bag), np.log(np.array(sizes, dtype=float))
    w = np.zeros(len(features) + 2)
    w[-2], w[-1] = np.log(rate), -1.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights=w[col], minlength=sentence) + w[-2] + w[-1] * size
        total = np.bincount(bag_of, weights=np.logaddexp(0, z), minlength=len(y))
        slope = np.where(y > 0, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0)
        g = slope[bag_of] / (1 + np.exp(-np.clip(z, -500, 500)))
        grad = np.append(np.bincount(col, weights=g[row], minlength=len(features)), [g.sum(), (g * size).sum()])
        grad[:-2] += l2 * len(y) / 100 * w[:-2]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        w -= 0.1 * (1 - 0.9 * step / steps) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = {f: float(w[i]) for f, i in features.items() if abs(w[i]) > 1e-3}
    return ToxicityModel(weights, float(w[-2]), float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled rows outside the held-out third.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). Rows
    with a null id or label teach nothing; ids labelled twice count once, as
    toxic if any label says so.
    """
    marked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    chosen = marked.join(F.broadcast(bounded_sample(marked, "doc_id", max_documents)), "doc_id")
    rows = id_and_text(docs).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()
    return fit_toxicity(rows["text"].tolist(), rows["toxic"].astype(int).tolist())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7,
    id_col: str = "doc_id", text_col: str = "text", sentence_threshold: float = 0.5,
) -> DataFrame:
    """Per row: doc_id, score (0 to 1), sentences and predicted (1 from ``threshold`` on).

    ``sentences`` are those whose own probability reaches ``sentence_threshold``:
    start, end (code points) and score. A null text counts as empty.
    """

    def make():
        def compute(texts):
            judged = [model.judge(t, sentence_threshold) for t in texts]
            return {"score": [score for score, _ in judged], "sentences": [found for _, found in judged]}
        return compute

    columns = "score double, sentences array<struct<start:int,end:int,score:double>>"
    scored = map_texts(id_and_text(docs, id_col, text_col), columns, make)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def offending_sentences(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The sentences whose own probability reaches ``threshold``, one per row: doc_id, start, end (code points), score."""
    found = score_toxicity(docs, model, sentence_threshold=threshold)
    return found.select("doc_id", F.explode("sentences").alias("s")).select("doc_id", "s.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and locate its offending sentences, having learned from the labelled rows outside the held-out third."""
    docs = read(spark, folder, "documents")
    model = train_toxicity(docs, read(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "sentences"
    )
