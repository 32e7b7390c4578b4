"""A distributed positional inverted index, and benchmark decontamination with it.

``index_words`` turns documents into index segments. A segment is one row and
holds, for a bounded number of documents, the sorted distinct terms and each
term's postings: the positions where it stands. ``store_index`` keeps the
segments, so that any number of searches can read them.

``mark_items`` looks for test items in every segment. For a phrase it takes
the postings of the rarest term, shifts them by the term's place in the
phrase, and intersects them with the next rarest term's, so most phrases end
after a lookup or two.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from tillflow.llm.common import id_and_text, read, settle

# Letters a-z (either case), digits and every byte of a non-ASCII character make up words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


class TermCodes(dict):
    """The 64-bit code of each word; remembers the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word) >> 1
        return code

    def of(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


def build_segment(ids: list, texts: list[np.ndarray]) -> dict:
    """One segment from documents given as term codes. Positions run on from document to document."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    words = np.concatenate([*texts, np.empty(0, dtype=np.int64)])
    order = np.argsort(words, kind="stable").astype(np.int32)
    terms, starts = np.unique(words[order], return_index=True)
    return {
        "ids": ids, "lengths": lengths.tobytes(), "terms": terms.tobytes(),
        "starts": np.append(starts, len(words)).astype(np.int32).tobytes(), "positions": order.tobytes(),
    }


def index_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", segment_words: int = 1_000_000) -> DataFrame:
    """Index segments of about ``segment_words`` words each; a longer document has one to itself.

    A null text has no words. Rows that repeat an id stay apart.
    """
    rows = id_and_text(docs, id_col, text_col)
    binary = [StructField(c, BinaryType()) for c in ("lengths", "terms", "starts", "positions")]
    schema = StructType([StructField("ids", ArrayType(rows.schema["doc_id"].dataType)), *binary])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, ids, texts, size = TermCodes(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(None if pd.isna(doc_id) else doc_id)
                texts.append(codes.of(text))
                size += len(texts[-1])
                if size >= segment_words:
                    yield pd.DataFrame([build_segment(ids, texts)])
                    ids, texts, size = [], [], 0
        if ids:
            yield pd.DataFrame([build_segment(ids, texts)])

    return rows.mapInPandas(run, schema)


class Segment:
    """A segment's postings, ready to search."""

    def __init__(self, row):
        self.lengths = np.frombuffer(row.lengths, dtype=np.int64)
        self.terms = np.frombuffer(row.terms, dtype=np.int64)
        self.starts = np.frombuffer(row.starts, dtype=np.int32)
        self.positions = np.frombuffer(row.positions, dtype=np.int32)
        self.ends = np.cumsum(self.lengths)

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each term its place in the index and how often it occurs (0: not at all)."""
        if not len(self.terms):
            return np.zeros(len(terms), dtype=np.int64), np.zeros(len(terms), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at, np.where(self.terms[at] == terms, self.starts[at + 1] - self.starts[at], 0)

    def postings(self, at: int) -> np.ndarray:
        return self.positions[self.starts[at]:self.starts[at + 1]]

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def phrase(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Start positions of a phrase, given its terms' places and counts."""
        begins = None
        for k in np.argsort(counts, kind="stable"):
            postings = self.postings(at[k])
            if begins is None:
                begins = postings - k
            else:
                found = np.minimum(np.searchsorted(postings, begins + k), len(postings) - 1)
                begins = begins[postings[found] == begins + k]
            if not len(begins):
                break
        begins = begins[begins >= 0]
        return begins[self.document_of(begins) == self.document_of(begins + len(at) - 1)]

    def near(self, at: np.ndarray, counts: np.ndarray, within: int) -> np.ndarray:
        """Documents in which all given terms stand at most ``within`` words from one posting of the first."""
        middle = self.postings(at[0])
        home = self.document_of(middle)
        low = np.maximum(middle - within, self.ends[home] - self.lengths[home]).astype(np.int32)
        high = np.minimum(middle + within + 1, self.ends[home]).astype(np.int32)
        for k in 1 + np.argsort(counts[1:], kind="stable"):
            postings = self.postings(at[k])
            keep = np.searchsorted(postings, high) > np.searchsorted(postings, low)
            home, low, high = home[keep], low[keep], high[keep]
        return np.unique(home)


def prepare_items(
    items: list[tuple[str, str]], rare_terms: int, within: int
) -> list[tuple[str, np.ndarray, list[np.ndarray]]]:
    """Each item with words: its id, its terms, and the rare terms of each of its stretches.

    The stretches cover the item and have up to ``within`` words each. Their
    rare terms are the distinct ones that the fewest items share, rarest first.
    """
    codes = TermCodes()
    coded = [(item, terms) for item, text in items if len(terms := codes.of(text))]
    shared = Counter(t for _, terms in coded for t in set(terms.tolist()))
    rarest = lambda stretch: np.array(sorted(set(stretch.tolist()), key=lambda t: (shared[t], t))[:rare_terms])
    return [
        (item, terms, [rarest(stretch) for stretch in np.array_split(terms, -(-len(terms) // within))])
        for item, terms in coded
    ]


def mark_items(
    segments: DataFrame, items: list[tuple[str, str]], window: int = 13, rare_terms: int = 5, within: int = 25
) -> DataFrame:
    """Per indexed row: doc_id, segment and place in it, n_words, hits, items and near_items.

    ``items`` are pairs of id and text. ``hits`` are the stretches of words
    (start, end) covered by occurrences of ``window`` consecutive words of an
    item, or of a whole shorter item; ``items`` the sorted ids of the items that
    occur. ``near_items`` are those with a stretch of up to ``within`` words whose
    ``rare_terms`` rarest words all stand within ``within`` words of the very
    rarest, in any order; so a copy of a whole stretch is always found.
    """
    prepared = segments.sparkSession.sparkContext.broadcast(prepare_items(items, rare_terms, within))
    schema = StructType([
        StructField("doc_id", segments.schema["ids"].dataType.elementType),
        *StructType.fromDDL("segment long, place int, n_words long, hits array<struct<start:int,end:int>>, "
                            "items array<string>, near_items array<string>"),
    ])

    def search(segment: Segment) -> tuple[np.ndarray, dict[int, set[str]], dict[int, set[str]]]:
        hit = np.zeros(int(segment.lengths.sum()), dtype=bool)
        exact, near = defaultdict(set), defaultdict(set)
        for item, terms, stretches in prepared.value:
            for rare in stretches:
                at, counts = segment.lookup(rare)
                if counts.min() > 0:
                    for doc in segment.near(at, counts, within):
                        near[int(doc)].add(item)
            at, counts = segment.lookup(terms)
            size = min(window, len(terms))
            for k in np.flatnonzero(np.convolve(counts > 0, np.ones(size, dtype=int), "valid") == size):
                begins = segment.phrase(at[k:k + size], counts[k:k + size])
                for begin in begins:
                    hit[begin:begin + size] = True
                for doc in np.unique(segment.document_of(begins)):
                    exact[int(doc)].add(item)
        return hit, exact, near

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                segment = Segment(row)
                hit, exact, near = search(segment)
                hits = [[] for _ in row.ids]
                for doc in exact:
                    end = segment.ends[doc]
                    edges = np.diff(hit[end - segment.lengths[doc]:end].astype(np.int8), prepend=0, append=0)
                    hits[doc] = list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()))
                docs = range(len(row.ids))
                yield pd.DataFrame({
                    "doc_id": pd.Series(list(row.ids)), "segment": row.segment, "place": docs, "n_words": segment.lengths, "hits": hits,
                    "items": [sorted(exact.get(i, ())) for i in docs],
                    "near_items": [sorted(near.get(i, ())) for i in docs],
                })

    return segments.mapInPandas(run, schema)


def store_index(segments: DataFrame) -> DataFrame:
    """Keep index segments in the shared checkpoint folder and number them, for searches to come."""
    return settle(segments).withColumn("segment", F.monotonically_increasing_id())


def covered_words(hits: Column) -> Column:
    """How many words lie in at least one of the stretches."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(hits), start,
        lambda done, h: F.struct(
            F.greatest(done["end"], h["end"]).alias("end"),
            (done["n"] + F.greatest(h["end"] - F.greatest(h["start"], done["end"]), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = 32_000_000, words_per_hit: int = 20
) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items, near_items and contaminated.

    ``benchmark`` has item_id and text. Tasks hold it in parts of about
    ``part_bytes``; one that is larger searches the stored index several times.
    A document is contaminated when at least one in ``words_per_hit`` of its
    words is hit. Null texts have no words; an item with a null id is named by
    an empty string.
    """
    segments = store_index(index_words(docs))
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // part_bytes + 1
    marked = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        found = mark_items(segments, [tuple(r) for r in rows])
        marked = found if marked is None else marked.unionByName(found)
    if parts > 1:
        lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "items", "near_items")]
        marked = marked.groupBy("segment", "place", "doc_id", "n_words").agg(*lists)
    sets = {c: F.array_sort(F.array_distinct(c)) for c in ("items", "near_items")}
    return marked.withColumns(sets | {"n_hit": covered_words(F.col("hits"))}).select(
        "doc_id", "n_words", "n_hit", "items", "near_items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )
