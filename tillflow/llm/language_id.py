"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound into
one vector by permuting (rotating) its letters' vectors by position and
multiplying them; a text is the sum (bundle) of its trigrams. A language's
prototype is the bundle of its training texts, and a text gets the language
whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillflow.llm.common import held_out, id_and_text, map_texts, read

UNDETERMINED = "und"
SPACE = 32


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The random vectors of code points, made by hashing, so every machine gets the same ones."""
    x = codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    x = x + np.arange(1, dimensions // 64 + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    bits = np.unpackbits(x.view(np.uint8), axis=1)
    return (bits.astype(np.int8) * 2 - 1).reshape(len(codes), dimensions)


def trigrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct letter trigrams, each as one number, and their counts; none without letters.

    ``letters`` is the letter table. Letters are lower-cased; everything between words counts as one space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    is_letter = letters[codes]
    if not is_letter.any():
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes = np.where(is_letter, codes, SPACE)[keep].astype(np.int64)
    codes = np.concatenate([[SPACE], codes[:-1] if codes[-1] == SPACE else codes, [SPACE]])
    return np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)


class Bundler:
    """Turns texts into vectors; remembers the bound vectors of the trigrams met so far, up to a limit."""

    def __init__(self, dimensions: int, memory: int = 16_384):
        self.dimensions = dimensions
        self.letters = letter_table()
        self.rows: dict[int, int] = {}
        self.bound = np.empty((memory, dimensions), dtype=np.float32)
        self.taken = np.empty((1024, dimensions), dtype=np.float32)

    def bind(self, grams: np.ndarray) -> np.ndarray:
        """One vector per trigram: its letters' vectors, rotated by position and multiplied."""
        out = np.ones((len(grams), self.dimensions), dtype=np.int8)
        for turn, shift in enumerate((0, 21, 42)):
            letters, at = np.unique(grams >> shift & 0x1FFFFF, return_inverse=True)
            out *= np.roll(letter_vectors(letters, self.dimensions), turn, axis=1)[at]
        return out.astype(np.float32)

    def vector(self, text: str) -> np.ndarray | None:
        """The bundle of a text's trigrams, scaled to length 1; None for a text without letters."""
        grams, counts = trigrams(text, self.letters)
        if not len(grams):
            return None
        bundle = np.zeros(self.dimensions, dtype=np.float32)
        for i in range(0, len(grams), len(self.taken)):
            part = grams[i:i + len(self.taken)].tolist()
            new = [g for g in part if g not in self.rows]
            if len(self.rows) + len(new) > len(self.bound):
                self.rows, new = {}, part
            if new:
                first = len(self.rows)
                self.bound[first:first + len(new)] = self.bind(np.array(new, dtype=np.int64))
                self.rows.update(zip(new, range(first, first + len(new))))
            at = np.fromiter(map(self.rows.__getitem__, part), dtype=np.int64, count=len(part))
            taken = np.take(self.bound, at, axis=0, out=self.taken[:len(part)], mode="clip")
            bundle += counts[i:i + len(part)].astype(np.float32) @ taken
        return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


@dataclass
class LanguageProfiles:
    """One prototype of length 1 per language."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: str, bundler: Bundler) -> tuple[str, float]:
        """The language with the largest cosine (ties: the first by name) and that cosine, at least 0."""
        vector = bundler.vector(text) if self.languages else None
        if vector is None:
            return UNDETERMINED, 0.0
        cosines = self.prototypes @ vector
        best = int(np.argmax(cosines))
        return self.languages[best], min(1.0, max(0.0, float(cosines[best])))


def fit_profiles(texts: list[str], langs: list[str], dimensions: int = 512) -> LanguageProfiles:
    bundler = Bundler(dimensions)
    sums: dict[str, np.ndarray] = {}
    for text, lang in zip(texts, langs):
        if (vector := bundler.vector(text)) is not None:
            sums[lang] = sums.get(lang, 0) + vector
    names = sorted(sums)
    stacked = np.array([sums[n] / np.linalg.norm(sums[n]) for n in names], dtype=np.float32)
    return LanguageProfiles(names, stacked.reshape(len(names), dimensions))


def train_profiles(docs: DataFrame, per_language: int = 1500) -> LanguageProfiles:
    """Learn from at most ``per_language`` texts of each language outside the held-out third.

    The texts are those with the smallest hashed ids. Rows without id, text or language teach nothing.
    """
    usable = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= per_language).select("doc_id").distinct()
    )
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "lang").toPandas()
    return fit_profiles(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: doc_id, lang_pred (``und`` for a null text or one without letters) and score."""

    def make():
        bundler = Bundler(profiles.prototypes.shape[1])

        def compute(texts):
            found = [profiles.predict(t, bundler) for t in texts]
            return {"lang_pred": [x for x, _ in found], "score": [y for _, y in found]}
        return compute

    return map_texts(id_and_text(docs, id_col, text_col), "lang_pred string, score double", make)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, having learned outside the held-out third."""
    docs = read(spark, folder, "documents")
    return identify_languages(docs, train_profiles(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
