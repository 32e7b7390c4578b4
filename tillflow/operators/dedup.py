"""Latest row per transaction and the newer-wins upsert into the fact table.

Both are one grouped ``min`` over a struct whose leading fields encode the
winner order, so Spark combines rows on the map side before the shuffle:
an id that repeats on a third of all lines still leaves each map task as a
single row. A window per id would instead ship every copy to one task.
Combining sorts whole rows in the map tasks, though, which spills where these
read much, so rows whose ids hardly repeat are better sorted after the shuffle.

Winner order, first difference decides:
1. the greatest event time;
2. the stored fact row over an incoming one (an equal time never replaces);
3. the earlier arrival rank (file order of one-at-a-time loads);
4. the smallest ``source_file`` in string order;
5. the smallest data-line number.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.schemas import FACT_COLUMNS

# Columns a sales row carries besides its id.
ROW_COLUMNS = (
    "timestamp",
    "business_date",
    "store_id",
    "sku",
    "sku_name",
    "quantity",
    "price",
    "source_file",
)

STORED, INCOMING = 0, 1

# Ids are counted in this many slots to tell whether one of them repeats much.
ID_SLOTS = 1 << 16
# Rows of one id that a single task takes without harm, at least.
TASK_ROWS = 1_000_000
# Rows that a task sorts by their ids at once.
PART_ROWS = 500_000


def count_and_repeats(rows: DataFrame) -> tuple[int, bool]:
    """How many rows there are, and whether one id may hold more than a twentieth of them and than ``TASK_ROWS``.

    Told by counts of hashed ids, which take the same little room for any number of rows.
    """
    slot = F.pmod(F.xxhash64("transaction_id"), F.lit(ID_SLOTS)).alias("slot")
    total, most = rows.groupBy(slot).count().agg(F.sum("count"), F.max("count")).first()
    return total or 0, (most or 0) > max(TASK_ROWS, (total or 0) // 20)


def _winner_struct(origin: Column, arrival: Column, extra: tuple[str, ...], columns: tuple[str, ...] = ROW_COLUMNS) -> Column:
    return F.struct(
        F.negative(F.unix_micros("timestamp")).alias("_neg_ts"),
        origin.alias("_origin"),
        arrival.alias("_arrival"),
        F.col("source_file").alias("_file"),
        F.col("line_no").alias("_line"),
        *[F.col(c) for c in columns if c not in ("timestamp", "source_file")],
        *[F.col(c) for c in extra],
    )


def _winning_row(columns: tuple[str, ...] = ROW_COLUMNS) -> list[Column]:
    """The columns of the winner ``w``; its time and file are kept once, as what orders it."""
    kept = {"timestamp": F.timestamp_micros(F.negative("w._neg_ts")), "source_file": F.col("w._file")}
    return [(kept[c] if c in kept else F.col("w." + c)).alias(c) for c in columns]


def latest_per_transaction(
    valid: DataFrame, arrival: Column | None = None, combine_first: bool = True, columns: tuple[str, ...] = ROW_COLUMNS,
    parts: int | None = None,
) -> DataFrame:
    """One row per ``transaction_id``: its latest valid row.

    ``valid`` holds normalized rows with ``source_file`` and ``line_no``.
    ``arrival`` optionally ranks files by arrival; ties on time then go to
    the earlier arrival before file name and line number. The winner's
    ``line_no`` is kept so it can be located. Without ``combine_first`` all
    rows of an id go to one task, for ids that hold few of the rows, in
    ``parts`` parts if given. ``columns`` are those to return of the winner.
    """
    arrival = F.lit(0) if arrival is None else arrival
    w = _winner_struct(F.lit(INCOMING), arrival, (), columns)
    if not combine_first:
        valid = valid.repartition("transaction_id") if parts is None else valid.repartition(parts, "transaction_id")
    best = valid.groupBy("transaction_id").agg(F.min(w).alias("w"))
    return best.select(
        "transaction_id",
        *_winning_row(columns),
        F.col("w._line").alias("line_no"),
    )


def merge_newer_wins(
    fact: DataFrame,
    incoming: DataFrame,
    run_time: _dt.datetime,
    arrival: Column | None = None,
) -> DataFrame:
    """The fact table after merging ``incoming`` rows, newer wins.

    ``incoming`` may hold many rows per id (all valid rows of a batch) or one
    (the batch's latest rows): the result is the same. Stored rows keep their
    ``processed_at``; rows written by this merge get ``run_time``. No stored
    row is ever dropped, and stored rows are looked up on every date, since a
    winner may move a sale to another day or store.
    """
    arrival = F.lit(0) if arrival is None else arrival
    stored = fact.select(
        "transaction_id",
        *ROW_COLUMNS,
        F.lit(None).cast("int").alias("line_no"),
        "processed_at",
        F.lit(STORED).alias("_o"),
        F.lit(0).alias("_a"),
    )
    new = incoming.select(
        "transaction_id",
        *ROW_COLUMNS,
        "line_no",
        F.lit(run_time).cast("timestamp").alias("processed_at"),
        F.lit(INCOMING).alias("_o"),
        arrival.cast("long").alias("_a"),
    )
    both = stored.unionByName(new)
    w = _winner_struct(F.col("_o"), F.col("_a").cast("long"), ("processed_at",))
    best = both.groupBy("transaction_id").agg(F.min(w).alias("w"))
    return best.select(
        "transaction_id",
        *_winning_row(),
        F.col("w.processed_at").alias("processed_at"),
    ).select(*FACT_COLUMNS)


def compare_with_stored(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Pair each id's stored row with its incoming latest row (full outer join on the id).

    Adds ``change``: ``INSERTED`` (only incoming), ``REPLACED`` (incoming
    strictly newer), ``KEPT_EQUAL``, ``KEPT_NEWER`` or ``UNTOUCHED`` (only
    stored). Stored columns are prefixed ``old_``, incoming ones ``new_``.
    """
    cols = ("timestamp", "business_date", "store_id", "sku", "quantity", "price", "source_file")
    old = fact.select(
        "transaction_id", F.lit(True).alias("_stored"), *[F.col(c).alias("old_" + c) for c in cols]
    )
    new = latest.select(
        "transaction_id", F.lit(True).alias("_incoming"), *[F.col(c).alias("new_" + c) for c in cols]
    )
    pair = old.join(new, "transaction_id", "full_outer")
    change = (
        F.when(F.col("_stored").isNull(), F.lit("INSERTED"))
        .when(F.col("_incoming").isNull(), F.lit("UNTOUCHED"))
        .when(F.col("new_timestamp") > F.col("old_timestamp"), F.lit("REPLACED"))
        .when(F.col("new_timestamp") == F.col("old_timestamp"), F.lit("KEPT_EQUAL"))
        .otherwise(F.lit("KEPT_NEWER"))
    )
    return pair.withColumn("change", change).drop("_stored", "_incoming")


def released_sales(fact: DataFrame, valid: DataFrame) -> DataFrame:
    """The latest row of each id in ``valid``, and what merging it into ``fact`` does.

    ``effect`` is ``INSERTED``, ``REPLACED`` (the stored row is older) or
    ``KEPT`` (it is not). ``valid`` also holds ``raw_data``, the line's text.
    Ties on time go to the smallest file, line number (null last) and text.
    """
    order = F.struct(
        F.negative(F.unix_micros("timestamp")).alias("newest"), "source_file",
        F.col("line_no").isNull().alias("unnumbered"), "line_no", "raw_data",
    )
    best = valid.groupBy("transaction_id").agg(F.min_by(F.struct("line_no", *ROW_COLUMNS), order).alias("w"))
    stored = fact.select("transaction_id", F.col("timestamp").alias("stored_at"))
    effect = (
        F.when(F.col("stored_at").isNull(), F.lit("INSERTED"))
        .when(F.col("stored_at") < F.col("w.timestamp"), F.lit("REPLACED")).otherwise(F.lit("KEPT"))
    )
    return best.join(stored, "transaction_id", "left").select("transaction_id", effect.alias("effect"), "w.*")


def superseded_lines(valid: DataFrame) -> DataFrame:
    """Valid lines that lost deduplication, with where the winner of their id sits."""
    place = F.struct(F.negative(F.unix_micros("timestamp")).alias("newest"), "source_file", "line_no")
    # Only ids with several lines are joined. Grouped by one more column than the join needs, they are
    # dealt out again for it, so Spark can split the lines of an id that many tills share.
    winners = valid.groupBy("transaction_id", F.length("transaction_id").alias("_length")).agg(
        F.min(place).alias("w"), F.count(F.lit(1)).alias("_lines")
    ).where("_lines > 1").select(
        "transaction_id", F.col("w.source_file").alias("winner_file"), F.col("w.line_no").alias("winner_line_no")
    )
    joined = valid.select("source_file", "line_no", "transaction_id").join(winners, "transaction_id")
    is_winner = (F.col("source_file") == F.col("winner_file")) & (F.col("line_no") == F.col("winner_line_no"))
    return joined.filter(~is_winner).select(
        "source_file", "line_no", "transaction_id", "winner_file", "winner_line_no"
    )


def line_fates(checked: DataFrame, latest: DataFrame) -> DataFrame:
    """Each data line as ``LOADED`` (winner), ``REJECTED`` (with reason) or ``SUPERSEDED``."""
    winners = latest.select("source_file", "line_no", F.lit(True).alias("_won"))
    joined = checked.select("source_file", "line_no", "error_reason").join(
        winners, ["source_file", "line_no"], "left"
    )
    fate = (
        F.when(F.col("error_reason").isNotNull(), F.lit("REJECTED"))
        .when(F.col("_won"), F.lit("LOADED"))
        .otherwise(F.lit("SUPERSEDED"))
    )
    return joined.select("source_file", "line_no", fate.alias("fate"), "error_reason")
