"""Near-duplicate groups by MinHash.

Texts with equal shingle sets are one class. Classes that agree in a band of
their one-permutation sketch share a bucket. A bucket does not link all its
pairs: its hubs, the members that meet the most others over all buckets, are
compared with every member, so the number of pairs follows the number of
rows. Most members then belong to one group, whose pairs need no comparison.
Members of buckets that still hold several groups are dealt out again by
longer bands, which only texts that are more alike share, so that each stray
meets its own kin in a small bucket, where all pairs are compared. Comparisons
use the full shingle sets; linked classes form groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillflow.llm.common import id_and_text, map_texts, read, settle
from tillflow.llm.components import connected_components
from tillflow.llm.shingles import OnePermutationSketch, Shingler

HUBS = 2
SMALL_BUCKET = 8
# Bands and rows in a band, one pair of numbers for each time that texts are dealt out.
LEVELS = ((32, 4), (64, 12))
# Shingle sets of up to this size in all are sent to every task; larger ones are shuffled to their pairs.
BROADCAST_BYTES = 16_000_000


def sketch_texts(rows: DataFrame, words: int, bands: int, band_rows: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set (set_a, set_b), and one hash per band."""

    def make():
        shingler, sketch = Shingler(words), OnePermutationSketch(bands, band_rows)

        def compute(texts):
            sets = [shingler.of(t) for t in texts]
            signed = lambda x: int(np.uint64(x).astype(np.int64))
            return {
                "n_shingles": [len(s) for s in sets],
                "set_a": [signed(np.bitwise_xor.reduce(s)) if len(s) else 0 for s in sets],
                "set_b": [signed(s.sum(dtype=np.uint64)) if len(s) else 0 for s in sets],
                "bands": [sketch.of(s).astype(np.int64) if len(s) else [] for s in sets],
            }
        return compute

    return map_texts(rows, "n_shingles long, set_a long, set_b long, bands array<long>", make)


def bucket_members(classes: DataFrame) -> DataFrame:
    """bucket, doc_id, n_shingles, group and the bucket's size, for buckets with two groups or more."""
    entries = classes.select("doc_id", "n_shingles", "group", F.explode("bands").alias("bucket"))
    sizes = (
        entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("group").alias("one"), F.max("group").alias("other"))
        .where("one != other").select("bucket", "size")
    )
    return settle(entries.join(sizes, "bucket"))


def enough_shared(shared: Column, one: str | Column, other: str | Column, least_percent: int) -> Column:
    """Whether sets of sizes ``one`` and ``other`` with ``shared`` common shingles are similar enough."""
    one, other = (F.col(size) if isinstance(size, str) else size for size in (one, other))
    return 100 * shared >= least_percent * (one + other - shared)


def star_pairs(members: DataFrame, least_percent: int) -> DataFrame:
    """Distinct pairs (a < b) of a hub and a member of another group. In buckets of up to 8 all are hubs, in larger ones two are."""
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    by_weight = Window.partitionBy("bucket").orderBy(F.desc("weight"), "doc_id")
    hubs = settle(
        members.join(weights, "doc_id").withColumn("rank", F.row_number().over(by_weight))
        .where(F.col("rank") <= SMALL_BUCKET).where((F.col("size") <= SMALL_BUCKET) | (F.col("rank") <= HUBS))
        .select("bucket", F.col("doc_id").alias("hub"), F.col("n_shingles").alias("hub_shingles"), F.col("group").alias("hub_group"))
    )
    smaller = F.least("n_shingles", "hub_shingles")
    return (
        members.join(hubs, "bucket").where(F.col("group") != F.col("hub_group"))
        .where(enough_shared(smaller, "n_shingles", "hub_shingles", least_percent))
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    )


def split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the larger buckets that hold several groups, with their group and the bucket's largest one."""
    placed = (
        members.where(F.col("size") > SMALL_BUCKET).drop("group").join(groups, members["doc_id"] == groups["node"], "left")
        .select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group"))
    )
    largest = (
        placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("bucket", "largest")
    )
    return settle(placed.join(largest, "bucket"))


def stray_pairs(placed: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Distinct pairs (a < b) of different groups in one bucket that can be similar enough.

    Their number can grow with the square of a bucket's size.

    Of two groups in a bucket one at most is its largest, so joining the
    members outside the largest group with all members meets every such pair.
    Two sets share no more than either has in common with all other sets.
    """
    own = (
        sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
        .groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    )
    known = placed.join(own, "doc_id", "left").withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
    known = settle(known.where(enough_shared(F.col("common"), "n_shingles", "common", least_percent)).drop("own"))
    strays = known.where("group != largest").select(
        "bucket", F.col("doc_id").alias("stray"), F.col("n_shingles").alias("stray_shingles"),
        F.col("common").alias("stray_common"), F.col("group").alias("stray_group"),
    )
    once = (F.col("group") == F.col("largest")) | (F.col("doc_id") < F.col("stray"))
    return (
        known.join(strays, "bucket").where((F.col("group") != F.col("stray_group")) & once)
        .where(enough_shared(F.least("common", "stray_common"), "n_shingles", "stray_shingles", least_percent))
        .select(F.least("doc_id", "stray").alias("a"), F.greatest("doc_id", "stray").alias("b")).distinct()
    )


def shingle_sets(ids: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """doc_id and shingles, the full set, of the rows whose doc_id is in ``ids``."""

    def make():
        shingler = Shingler(words)
        return lambda texts: {"shingles": [shingler.of(t).astype(np.int64) for t in texts]}

    return settle(map_texts(rows.join(ids.distinct(), "doc_id"), "shingles array<long>", make))


def confirm_pairs(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs whose full shingle sets have a Jaccard similarity of ``least_percent`` or more."""
    if 8 * (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) <= BROADCAST_BYTES:
        sets = F.broadcast(sets)
    shared = F.size(F.array_intersect("set_of_a", "set_of_b"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
        .where(enough_shared(shared, F.size("set_of_a"), F.size("set_of_b"), least_percent))
        .select("a", "b")
    )


def group_near_copies(
    docs: DataFrame, words: int = 5, least_percent: int = 80, levels: Sequence[tuple[int, int]] = LEVELS,
    exact: bool = False, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the smallest id of its group) and kept.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``least_percent`` or more; groups are all that links reach.
    Null texts and texts without words are linked with nothing. Rows that
    repeat an id count as one document.

    ``levels`` holds the number of bands and their length for each time that
    texts are dealt out to buckets. A link can be missed where two texts stay
    together only in large buckets and neither is a hub there; ``exact``
    compares all pairs that are left in such buckets, at a cost that can grow
    with the square of their size.
    """
    rows = id_and_text(docs, id_col, text_col)
    sketches = settle(sketch_texts(rows, words, *levels[0]))
    # The extra column makes Spark deal the classes out again for the join
    # below, which lets it split a partition with a frequent set.
    classes = settle(
        sketches.where("n_shingles > 0").groupBy("set_a", "set_b", (F.col("set_a") % 2).alias("odd"))
        .agg(F.min("doc_id").alias("class_id"))
    )
    ids = classes.select(F.col("class_id").alias("doc_id")).distinct()
    dealt, links = sketches.join(ids, "doc_id").withColumn("group", F.col("doc_id")), None
    for level in range(len(levels)):
        members = bucket_members(dealt)
        pairs = settle(star_pairs(members, least_percent))
        sets = shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), rows, words)
        confirmed = confirm_pairs(pairs, sets, least_percent)
        groups = connected_components(confirmed if links is None else links.union(confirmed))
        last = level + 1 == len(levels)
        if last and not exact:
            break
        links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        placed = split_buckets(members, groups)
        if placed.isEmpty():
            break
        if not last:
            left = placed.select("doc_id", "group").distinct()
            dealt = sketch_texts(rows.join(left, "doc_id", "left_semi"), words, *levels[level + 1]).join(left, "doc_id")
        else:
            sets = shingle_sets(placed.select("doc_id"), rows, words)
            confirmed = confirm_pairs(settle(stray_pairs(placed, sets, least_percent)), sets, least_percent)
            groups = connected_components(links.union(confirmed))
    found = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "class_id").alias("component_id"), F.lit(True).alias("any")
    )
    texts = sketches.select("doc_id", "n_shingles", "set_a", "set_b", (F.col("n_shingles") > 0).alias("any"))
    return texts.join(found, ["set_a", "set_b", "any"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, by four-word shingles."""
    return group_near_copies(read(spark, folder, "documents"), words=4)
