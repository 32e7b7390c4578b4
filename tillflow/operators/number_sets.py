"""Large sets of whole numbers as bitmaps, small enough to send to every task.

A set is a table with one row for each stretch of 32,768 numbers and one bit
for each number, so rows can be told by it where they lie, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sets of up to this many bytes are sent to every task; larger ones are joined by their stretches.
BROADCAST_BYTES = 64 << 20
# Hashed ids take one of this many numbers for each id in the set, so few ids outside it share one.
NUMBERS_FOR_EACH_ID = 32


def number_sets(rows: DataFrame, number: str, by: tuple[str, ...] = (), **also: Column) -> DataFrame:
    """The set of each group's values of ``number``, which count from 1, with further aggregates ``also``."""
    placed = rows.withColumns({"stretch": F.bitmap_bucket_number(number), "_bit": F.bitmap_bit_position(number)})
    # Moved before they are grouped: a bitmap from every task would be mostly empty.
    moved = placed.repartition(*by, "stretch")
    length = F.floor(F.max("_bit") / 8 + 1).cast("int")
    return moved.groupBy(*by, "stretch").agg(
        F.bitmap_construct_agg("_bit").alias("bits"), length.alias("_length"), *[c.alias(n) for n, c in also.items()]
    ).withColumn("bits", F.substring("bits", F.lit(1), F.col("_length"))).drop("_length")


def mark_members(rows: DataFrame, number: Column, sets: DataFrame, by: tuple[str, ...] = (), name: str = "member") -> DataFrame:
    """Add whether each row's ``number`` is in the set of its group; ``sets`` is stored, as it is read twice."""
    sets = sets.select(*by, "stretch", "bits")
    size = sets.agg(F.sum(F.length("bits") + 64)).first()[0] or 0
    placed = rows.withColumns({"stretch": F.bitmap_bucket_number(number), "_bit": F.bitmap_bit_position(number)})
    found = placed.join(F.broadcast(sets) if size <= BROADCAST_BYTES else sets, [*by, "stretch"], "left")
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    member = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    return found.select(*rows.columns, member.alias(name))


def hashed(column: str, ids: int) -> Column:
    """A number from 1 for an id, out of enough for a set of ``ids`` ids."""
    return F.pmod(F.xxhash64(column), F.lit(max(1, ids) * NUMBERS_FOR_EACH_ID)) + 1
