"""Mine phrases whose words occur together far more often than apart.

A phrase is frequent only if both of its parts without the last and without
the first word are. So phrases grow a word at a time: the frequent ones of one
length are sent to all tasks as double-array tries, numpy moves all positions
of a text through a trie at once, and where two neighbouring positions end in
accepting states, their phrases overlap in a candidate that is one word longer.
Each task counts its candidates; Spark sums the counts.

Candidates are those that the texts hold. Joining all frequent phrases that
overlap would make pairs with the square of a common word's neighbours.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillflow.llm.common import read, store
from tillflow.llm.double_array import DoubleArrayTrie

BREAK, NOTHING = 0, 1
# Words in a row of numbered texts. Spark reads 4096 rows at once, so they are kept short.
CHUNK_WORDS = 4_000
# Rows that a Python worker takes at once, of texts and of numbered texts.
TEXTS_AT_ONCE, CHUNKS_AT_ONCE = 1_000, 64
# Words of a language that a task remembers before it forgets those not met lately.
KNOWN_WORDS = 200_000
# Phrases in one trie; more take further passes over the texts.
TRIE_PHRASES = 200_000
TO_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")


class Symbols(dict):
    """A number for each word of one language; ends of pieces are 0, and the empty string between two blanks is 1.

    Words not met for a while are forgotten. ``new`` collects each word that
    is met for the first time, or again after that.
    """

    def __init__(self, lang: str):
        super().__init__()
        self.lang, self.seed, self.new = lang, zlib.crc32(lang.encode()), []
        self.forget()

    def forget(self) -> None:
        """Keep only the words met since the last call."""
        self.older = dict(self)
        self.clear()
        self.update({b"\n": BREAK, b"": NOTHING})

    def __missing__(self, word: bytes) -> int:
        symbol = self.older.get(word)
        if symbol is None:
            symbol = xxhash.xxh3_64_intdigest(word, self.seed) - 2**63
            self.new.append((symbol, self.lang, word.decode("utf-8", "replace")))
        self[word] = symbol
        return symbol

    def of(self, text: str) -> np.ndarray:
        """The symbols of a text, with a break at the end of each piece."""
        tokens = text.encode("utf-8", "replace").lower().translate(TO_BREAKS).replace(b"\n", b" \n ").split(b" ")
        symbols = np.fromiter(map(self.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        return np.append(symbols[symbols != NOTHING], BREAK)


def number_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From lang and text to rows of symbols, with the languages' numbers of words and the names of words new to this task."""
    languages: dict[str, Symbols] = {}
    for batch in batches:
        rows, parts, size, sizes = [], [], 0, Counter()
        for lang, text in zip(batch["lang"], batch["text"]):
            if lang not in languages:
                languages[lang] = Symbols(lang)
            parts.append(languages[lang].of(text))
            sizes[lang] += int(np.count_nonzero(parts[-1] != BREAK))
            size += len(parts[-1])
            if size >= CHUNK_WORDS:
                rows.append(np.concatenate(parts))
                parts, size = [], 0
        rows.append(np.concatenate(parts) if parts else np.empty(0, np.int64))
        new = [word for symbols in languages.values() for word in symbols.new]
        rest = [[] for _ in rows[1:]]
        yield pd.DataFrame({"symbols": rows, "sizes": [list(sizes.items()), *rest], "names": [new, *rest]})
        for symbols in languages.values():
            symbols.new = []
            if len(symbols) > KNOWN_WORDS:
                symbols.forget()


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the symbols in each batch."""
    for batch in batches:
        symbols = np.concatenate(batch["symbols"].tolist())
        found, counts = np.unique(symbols[symbols != BREAK], return_counts=True)
        yield pd.DataFrame({"symbol": found, "a": counts})


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python workers this many rows at a time, so that their memory is bounded."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def phrase_id(words: Column) -> Column:
    return F.xxhash64(words)


def count_longer(texts: DataFrame, phrases: DataFrame, least: int) -> DataFrame:
    """The frequent phrases one word longer than ``phrases`` (id, words): id (of all but the last word), next and a."""
    parts = max(1, -(-phrases.count() // TRIE_PHRASES))
    counted = []
    for part in range(parts):
        own = phrases.where(F.pmod("id", F.lit(parts)) == part).select("id", "words").toPandas()
        if own.empty:
            continue
        trie = DoubleArrayTrie(np.array(own["words"].tolist(), dtype=np.int64))

        ids, whole = own["id"].to_numpy(), parts == 1

        # Spark broadcasts these functions together with the trie. With all phrases in one trie, a candidate's
        # last words must be one of them too, and its last word has a code, which takes less room in the shuffle.
        def count(batches: Iterator[pd.DataFrame], trie=trie, whole=whole) -> Iterator[pd.DataFrame]:
            for batch in batches:
                symbols = np.concatenate(batch["symbols"].tolist())
                starts = trie.phrases_at(symbols)
                after = np.append(symbols[trie.length:], np.full(min(trie.length, len(symbols)), BREAK))
                follows = np.append(starts[1:], -1) >= 0 if whole else True
                at = np.flatnonzero((starts >= 0) & (after != BREAK) & follows)
                nexts, code = np.unique(trie.codes_of(after[at]) if whole else after[at], return_inverse=True)
                met, state = np.unique(starts[at] * max(1, len(nexts)) + code, return_inverse=True)
                yield pd.DataFrame({
                    "start": met // max(1, len(nexts)), "next": nexts[met % max(1, len(nexts))],
                    "a": np.bincount(state, minlength=len(met)),
                })

        def name(batches: Iterator[pd.DataFrame], letters=trie.alphabet, ids=ids, whole=whole) -> Iterator[pd.DataFrame]:
            for batch in batches:
                last = batch["next"].to_numpy()
                yield pd.DataFrame({"id": ids[batch["start"]], "next": letters[last - 1] if whole else last, "a": batch["a"]})

        sums = texts.select("symbols").mapInPandas(count, "start int, next long, a long").groupBy("start", "next").agg(F.sum("a").alias("a"))
        with rows_at_once(texts.sparkSession, CHUNKS_AT_ONCE):
            frequent = store(sums.where(F.col("a") >= least))
        counted.append(frequent.mapInPandas(name, "id long, next long, a long"))
    together = counted[0]
    for more in counted[1:]:
        together = together.union(more)
    return together


def frequent_phrases(rows: DataFrame, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words that occur ``least`` times or more in a language, and each language's words n.

    ``rows`` has lang and text. Phrases: lang, id, words (symbols), phrase and a, the count.
    """
    spark = rows.sparkSession
    with rows_at_once(spark, TEXTS_AT_ONCE):
        texts = store(rows.select("lang", "text").mapInPandas(number_words, (
            "symbols array<long>, sizes array<struct<lang: string, n: long>>,"
            "names array<struct<symbol: long, lang: string, word: string>>"
        )), "zstd")
    with rows_at_once(spark, CHUNKS_AT_ONCE):
        counts = store(
            texts.select("symbols").mapInPandas(count_words, "symbol long, a long").groupBy("symbol").agg(F.sum("a").alias("a"))
            .where(F.col("a") >= least)
        )
    sizes = texts.select(F.explode("sizes").alias("s")).groupBy("s.lang").agg(F.sum("s.n").alias("n"))
    words = texts.select(F.explode("names").alias("w")).select("w.*").distinct().join(counts, "symbol")
    single = F.array("symbol")
    longest = store(words.select("lang", phrase_id(single).alias("id"), single.alias("words"), F.col("word").alias("phrase"), "a"))
    found = names = longest
    for _ in range(most_words - 1):
        if longest.isEmpty():
            break
        longer = count_longer(texts, longest, least)
        last = names.select(F.col("words")[0].alias("next"), F.col("phrase").alias("last"))
        grown = F.concat("words", F.array("next"))
        longest = store(longer.join(longest.drop("a"), "id").join(last, "next").select(
            "lang", phrase_id(grown).alias("id"), grown.alias("words"), F.concat_ws(" ", "phrase", "last").alias("phrase"), "a"
        ))
        found = found.union(longest)
    return found, sizes


def score_phrases(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add l, r, n and score to phrases of two words or more, for the cut into two parts that scores lowest.

    The score is 1000 * a * n / (l * r), rounded down, with the parts' counts l
    and r. Numbers are decimals of up to 38 digits, so that no product overflows.
    """
    counts = phrases.select("id", F.col("a").alias("count"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = phrases.where(F.size("words") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "id", "words", "phrase", "a", "k", phrase_id(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        phrase_id(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"),
    )
    counted = (
        cuts.join(counts.select(F.col("id").alias("first"), F.col("count").alias("l")), "first")
        .join(counts.select(F.col("id").alias("rest"), F.col("count").alias("r")), "rest").join(sizes, "lang")
        .withColumns({"over": (exact("a") * 1000).cast("decimal(23,0)") * F.col("n").cast("decimal(15,0)"), "under": exact("l") * exact("r").cast("decimal(18,0)")})
        .withColumn("score", F.expr("over div under"))
    )
    return counted.groupBy("id").agg(F.min(F.struct("score", "k", "l", "r", "lang", "words", "phrase", "a", "n")).alias("cut")).select("id", "cut.*")


def drop_contained(scored: DataFrame, least_percent: int) -> DataFrame:
    """Drop phrases that a longer one contains with ``least_percent`` of their count.

    A phrase one word longer occurs at least as often as any longer still, so only those are asked.
    """
    longer = scored.where(F.size("words") > 2)
    inner = lambda start: phrase_id(F.slice("words", F.lit(start), F.size("words") - 1))
    inside = longer.select(F.explode(F.array(inner(1), inner(2))).alias("id"), "a").groupBy("id").agg(F.max("a").alias("within"))
    return scored.join(inside, "id", "left").where(F.coalesce(100 * F.col("within") < least_percent * F.col("a"), F.lit(True)))


def mine_phrases(
    docs: DataFrame, least: int = 100, most_words: int = 5, contained_percent: int = 100, top: int = 2000,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    ASCII letters are lower-cased. Phrases do not cross ``. , ; : ! ?`` or line
    ends; blanks and tabs part words. A null language is ``und``, a null text is
    empty. Ties go to the more frequent phrase, then to the first by bytes.
    """
    rows = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    phrases, sizes = frequent_phrases(rows, least, most_words)
    kept = store(drop_contained(store(score_phrases(phrases, sizes)), contained_percent))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of 32 parts first, so that no task ranks all phrases of a language.
    part = Window.partitionBy("lang", F.pmod("id", F.lit(32))).orderBy(*best)
    leading = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    return leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(
        F.col("rank") <= top
    ).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to five words that stand out most in each language's documents."""
    return mine_phrases(read(spark, folder, "documents"))
