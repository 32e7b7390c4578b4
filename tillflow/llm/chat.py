"""Collapse logged snapshots of conversations and render what remains.

Chat services log a conversation again after every turn, so most logged
conversations are prefixes of longer ones. Each turn gets a rolling hash of
the conversation up to it; a conversation whose whole hash is the prefix hash
of a longer one goes, and of equal conversations the smallest id stays.

All turns are sorted together, by conversation and turn, over as many tasks as
there are partitions, which gives each turn its position. From then on a
conversation is worked on in blocks of 256 positions, so even one that holds a
third of all turns is spread over many tasks, however its turns are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillflow.llm.common import read, settle

BLOCK_TURNS = 256
TURN = ["key", "unnumbered", "turn", "role", "a", "b"]


def prepare_turns(turns: DataFrame) -> DataFrame:
    """key, unnumbered, turn, role, text, and two hashes (a, b) of role and text.

    Null ids share one conversation, null roles and texts are empty. Turns
    without a number come last.
    """
    return turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit("second"), "text", "role")})


def place_turns(turns: DataFrame) -> DataFrame:
    """The distinct turns without their texts, each with its position (from 1), its block, and the conversation's n turns.

    Turns that share a number are ordered by role, then by hash.
    """
    # The ids grow along the sorted rows and are consecutive within a partition.
    rows = settle(
        turns.select(TURN).distinct().repartitionByRange(*TURN).sortWithinPartitions(*TURN)
        .withColumn("id", F.monotonically_increasing_id())
    ).withColumn("run", F.shiftright("id", 33))
    whole = Window.partitionBy("key")
    runs_before = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("key", "run").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("size")).select(
        "key", "run", (F.coalesce(F.sum("size").over(runs_before), F.lit(0)) + 1 - F.col("first")).alias("shift"),
        F.sum("size").over(whole).alias("n"),
    )
    return (
        rows.join(runs, ["key", "run"]).withColumn("position", F.col("id") + F.col("shift"))
        .withColumn("block", F.floor((F.col("position") - 1) / BLOCK_TURNS)).select(*TURN, "n", "position", "block")
    )


def prefix_hashes(places: DataFrame) -> DataFrame:
    """key, n, position, and a 128-bit hash (h1, h2) of the first ``position`` of the conversation's n turns."""
    placed = places.select(
        "key", "block", "n", "position", F.xxhash64("position", "a").alias("a"), F.xxhash64("position", "b").alias("b")
    )
    blocks_before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    xor = lambda c, w: F.coalesce(F.bit_xor(c).over(w), F.lit(0))
    before = placed.groupBy("key", "block").agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0")).select(
        "key", "block", xor("a0", blocks_before).alias("a0"), xor("b0", blocks_before).alias("b0")
    )
    running = Window.partitionBy("key", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumns({"a": xor("a", running), "b": xor("b", running)}).join(before, ["key", "block"]).select(
        "key", "n", "position",
        F.col("a").bitwiseXOR(F.col("a0")).alias("h1"), F.col("b").bitwiseXOR(F.col("b0")).alias("h2"),
    )


def maximal_conversations(places: DataFrame) -> DataFrame:
    """The keys of conversations that are no prefix of a longer one, one for each distinct conversation."""
    hashes = prefix_hashes(places)
    prefixes = hashes.where("position < n").select("position", "h1", "h2").distinct()
    whole = hashes.where("position = n").groupBy("position", "h1", "h2").agg(F.min("key").alias("key"))
    return whole.join(prefixes, ["position", "h1", "h2"], "left_anti").select("key")


def render(turn: Column) -> Column:
    """One turn between its markers; ``<|`` within a role or text is parted, so it cannot pass for one."""
    part = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), part(turn["role"]), F.lit("\n"), part(turn["text"]), F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of a table with conv_id, turn, role and text.

    Returns conv_id (a string; empty for a null id), part, n_turns and text. A
    part holds up to 256 turns, so nearly every conversation has one part;
    joining the parts in order gives the conversation. Repeated rows count once.
    """
    prepared = prepare_turns(turns)
    places = place_turns(prepared)
    kept = places.join(maximal_conversations(places), "key").select(*TURN, "position", "block")
    texts = prepared.groupBy(*TURN).agg(F.first("text").alias("text"))
    return (
        texts.join(kept, TURN).groupBy("key", "block")
        .agg(F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))
        .select(
            F.col("key").alias("conv_id"), F.col("block").alias("part"), F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", render), "").alias("text"),
        )
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one contains, as training text."""
    return format_chats(read(spark, folder, "conversations"))
