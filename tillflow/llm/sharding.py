"""Spread records over weighted shards by rendezvous hashing.

Every shard gives every record key a hashed score that grows with the shard's
weight, and the record goes to the shard with the highest one. A new shard
can only win records for itself, so no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillflow.llm.common import read


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that ``key`` belongs to; equal keys share one, a null key has its own.

    With u uniform in (0, 1), ``-ln(u) / weight`` is smallest for a shard with
    a probability in proportion to its weight. Ties go to the lower number.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(F.xxhash64(F.lit(shard), key), F.lit("shard")), 11)
        u = (bits.cast("double") + 0.5) / float(2**53)
        scores.append(F.struct((-F.ln(u) / float(weight)).alias("score"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(rows: DataFrame, shard: str, key: str, blocks: int = 64) -> DataFrame:
    """Add ``slot``: 0, 1, 2... within each shard, in an order that is random with respect to the data.

    Rows are ordered by a hash and numbered within blocks, which are ranges of
    that hash, then shifted by the sizes of the blocks before. So no task holds
    a whole shard, and the slots are the same for any number of blocks. Rows
    with equal keys are numbered in any order.
    """
    order = F.xxhash64(F.lit("order"), key)
    high_bits = F.shiftright(order, 33) + F.lit(1 << 30)
    blocked = rows.withColumn("_block", F.shiftright(high_bits * F.lit(blocks), 31))
    within = Window.partitionBy(shard, "_block").orderBy(order, key)
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    numbered = blocked.withColumn("_place", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, [shard, "_block"])
        .withColumn("slot", (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_block", "_place", "_start")
    )


def write_shards(rows: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write whole rows to ``path``, one ``shard=N`` folder per shard with rows."""
    rows.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Where every document goes with ``shards`` equal shards, and where with one more."""
    docs = read(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    count = docs.count()
    return number_slots(rows, "shard", "doc_id", blocks=max(16, count // 1_000_000)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
