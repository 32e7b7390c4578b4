"""Exact deduplication that survives one text on a third of all rows.

Only texts whose digest repeats can have a copy, so only those are set aside
and compared in full. They are combined in three steps, each comparing whole texts: within
each map task, then by digest and salt, then the salts' winners across salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillflow.llm.common import id_and_text, read, settle


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32, digest=text_digest
) -> DataFrame:
    """Per row: doc_id, keep_id, group_size, kept and digest.

    Rows are copies when their texts are identical; a null text counts as
    empty. The largest id of a group stays. Rows that repeat an id with the
    same text are copies too, and each of them is marked kept if its id is.
    A digest shared by different texts does not make them copies.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("digest", digest(F.col("text")))
    # Grouped by one more column than the join needs, the counts are dealt out
    # again for the join, and Spark can then split a partition with a hot digest.
    repeated = (
        rows.groupBy("digest", F.substring("digest", 1, 2).alias("head")).agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest")
    )
    candidates = settle(rows.join(repeated, "digest"))
    salted = candidates.groupBy(
        "digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    ).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    copies = candidates.join(groups, ["digest", "text"]).select("doc_id", "keep_id", "group_size", "digest")
    single = rows.join(repeated, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return single.unionByName(copies).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that each document belongs to."""
    return find_copies(read(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
