"""Staging: the numbered data lines of every accepted file.

A file's data lines are its physical lines after the header, stripped of
whitespace, with blank lines dropped, numbered 1, 2, 3... in file order.

Numbering a whole file with one window would put that file in one task,
and one file may hold a large share of a day's lines. Instead lines are
ranked inside fixed-size blocks of physical line numbers, each block's
size is counted, and a running sum over the (small) per-block table gives
each block's offset. No group is larger than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.text import strip_whitespace

# Physical lines per numbering block.
BLOCK_LINES = 1 << 16
# Per-file tables of up to this many rows are sent to every task.
BROADCAST_FILES = 100_000


def number_in_blocks(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str = "seq",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Number rows 1..n within ``group_col`` in ``order_col`` order.

    ``order_col`` must be a non-negative integer. Rows equal in
    ``(group_col, order_col)`` are copies of one row and collapse to one.
    """
    # One shuffle on (group, block) serves the copy collapse, the window and
    # the per-block counts.
    blocked = df.withColumn(
        "_block", F.floor(F.col(order_col) / F.lit(block_lines))
    ).repartition(group_col, "_block")
    other = [c for c in blocked.columns if c not in (group_col, "_block", order_col)]
    deduped = blocked.groupBy(group_col, "_block", order_col).agg(
        *[F.first(c).alias(c) for c in other]
    )
    return _number(deduped, group_col, "_block", order_col, out_col).drop("_block")


def _number(keyed: DataFrame, group_col: str, block_col: str, order_col, out_col: str) -> DataFrame:
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    in_block = Window.partitionBy(group_col, block_col).orderBy(*order)
    ranked = keyed.withColumn("_rank", F.row_number().over(in_block))
    # Counting a struct of every column keeps this branch's input identical
    # to the main branch's, so both read one shuffle instead of two.
    others = [c for c in keyed.columns if c not in (group_col, block_col)]
    sizes = keyed.groupBy(group_col, block_col).agg(F.count(F.struct(*others)).alias("_n"))
    before = (
        Window.partitionBy(group_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        group_col, block_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranked.join(offsets, [group_col, block_col])
        .withColumn(out_col, (F.col("_offset") + F.col("_rank")).cast("int"))
        .drop("_rank", "_offset")
    )


def number_by_blocks(
    df: DataFrame,
    group_col: str,
    block_col: str,
    order_col,
    out_col: str = "seq",
) -> DataFrame:
    """Number rows 1..n within ``group_col``, ordered by ``block_col`` then ``order_col``.

    ``order_col`` is a column name or a list of them. Every row gets its own
    number, equal rows included.

    Every ``(group, block)`` is ranked on its own; a running sum over the
    per-block sizes (one small row per block) gives each block's offset.
    """
    return _number(df.repartition(group_col, block_col), group_col, block_col, order_col, out_col)


def number_data_lines(
    lines: DataFrame,
    files: DataFrame | None = None,
    carry: tuple[str, ...] = (),
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Stage the data lines of the files in ``files`` (all files when None).

    Returns ``source_file, line_no, raw_line`` plus the ``carry`` columns
    taken from ``files`` (for instance the feed width or the file date).
    """
    src = lines.select("file_path", "line_no", "raw_line")
    if files is not None:
        keep = files.select("file_path", *carry)
        src = src.join(keep, "file_path", "inner") if carry else src.join(
            keep, "file_path", "left_semi"
        )
    data = (
        src.filter(F.col("line_no") >= 2)
        .withColumn("raw_line", strip_whitespace("raw_line"))
        .filter(F.col("raw_line") != "")
    )
    numbered = number_in_blocks(data, "file_path", "line_no", "data_line_no", block_lines)
    return numbered.select(
        F.col("file_path").alias("source_file"),
        F.col("data_line_no").alias("line_no"),
        "raw_line",
        *carry,
    )


def place_data_lines(lines: DataFrame, files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The data lines of ``files`` with ``file_line``, their place in the file, instead of their number.

    Lines stay where they are read: most uses need only their order, and
    ``number_placed_lines`` gives the numbers of those that are shown. Only
    where copies of a line came along are lines moved, to collapse each to one.
    """
    keep = files.select("file_path", *carry)
    if keep.count() <= BROADCAST_FILES:
        keep = F.broadcast(keep)
    wanted = lines.join(keep, "file_path").where("line_no >= 2")
    data = wanted.withColumn("raw_line", strip_whitespace("raw_line")).where("raw_line != ''")
    # Lines with a chunk were read from files, each once.
    if "chunk" not in lines.columns and has_copies(wanted):
        same = [c for c in data.columns if c not in ("file_path", "line_no")]
        data = data.groupBy("file_path", "line_no").agg(*[F.first(c).alias(c) for c in same])
    return data.select(F.col("file_path").alias("source_file"), F.col("line_no").alias("file_line"), "raw_line", *carry)


def has_copies(lines: DataFrame) -> bool:
    """Whether any line number of a file comes twice, told by one bitmap for each stretch of a file."""
    stretches = lines.groupBy("file_path", F.bitmap_bucket_number("line_no").alias("stretch")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no"))).alias("numbers"),
    )
    return not stretches.where("lines > numbers").isEmpty()


def number_placed_lines(placed: DataFrame, shown: Column | None = None) -> DataFrame:
    """Replace ``file_line`` by ``line_no``, 1, 2, 3... within each file.

    ``shown`` picks the lines to return. Of the others, which count all the
    same, only the places are moved.
    """
    shown = F.lit(True) if shown is None else shown
    rest = [c for c in placed.columns if c not in ("source_file", "file_line")]
    slim = placed.select(
        "source_file", "file_line", F.floor(F.col("file_line") / BLOCK_LINES).alias("_block"),
        F.when(shown, F.struct(*rest)).alias("_line"),
    )
    numbered = number_by_blocks(slim, "source_file", "_block", "file_line", "line_no")
    return numbered.where("_line IS NOT NULL").select("source_file", "line_no", "_line.*")


def file_line_totals(data_lines: DataFrame) -> DataFrame:
    """Data-line count and whether any line holds invalid UTF-8, per file."""
    return data_lines.groupBy("source_file").agg(
        F.count("*").alias("data_lines"),
        F.max((~F.is_valid_utf8("raw_line")).cast("int")).alias("bad_text"),
    )
