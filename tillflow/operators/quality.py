"""Line quality: split, coerce, validate, quarantine and normalize.

Everything here is a narrow projection over the data lines: no shuffle,
one pass, all built-in expressions. Each line gets at most one reason, the
first rule it fails, so a line is either quarantined or valid, never both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.coerce import (
    is_positive_number,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from tillflow.functions.text import split_fields, trim_spaces
from tillflow.schemas import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    INVALID_TIMESTAMP,
    MAX_SKU_LENGTH,
    NULL_SKU_NAME,
    NULL_TRANSACTION_ID,
    SKU_TOO_LONG,
)

# Sales fields by position, as the feed's header names them (1-based order).
FIELD_NAMES = (
    "transaction_id",
    "ts_text",
    "store_id",
    "sku",
    "sku_name",
    "quantity_text",
    "price_text",
)
SALES_WIDTH = len(FIELD_NAMES)

LINE_KEY = ("source_file", "line_no")


def width_reason(width: Column, expected: Column) -> Column:
    """The count-mismatch reason text, e.g. ``COLUMN_COUNT_MISMATCH(8 cols, expected 7)``."""
    return F.format_string("COLUMN_COUNT_MISMATCH(%d cols, expected %d)", width, expected)


def split_lines(data_lines: DataFrame) -> DataFrame:
    """Add ``width`` and the seven positional sales fields (untrimmed, null when absent)."""
    fields = split_fields("raw_line")
    return data_lines.select(
        "*",
        F.size(fields).cast("int").alias("width"),
        *[F.try_element_at(fields, F.lit(i + 1)).alias(n) for i, n in enumerate(FIELD_NAMES)],
    )


def _rules(expected: Column) -> list[tuple[Column, Column]]:
    """The rules in order, as (reason, fails) pairs over the typed columns."""
    width, qty, price = F.col("width"), F.col("quantity"), F.col("price")
    return [
        (width_reason(width, expected), width != expected),
        (F.lit(NULL_TRANSACTION_ID), trim_spaces("transaction_id") == ""),
        (F.lit(INVALID_TIMESTAMP), F.col("ts").isNull()),
        (F.lit(SKU_TOO_LONG), F.length(trim_spaces("sku")) > MAX_SKU_LENGTH),
        (F.lit(NULL_SKU_NAME), trim_spaces("sku_name") == ""),
        (F.lit(INVALID_QUANTITY), qty.isNull() | (qty <= 0)),
        (F.lit(INVALID_PRICE), price.isNull() | ~F.col("positive")),
    ]


def line_is_valid() -> Column:
    """True when a checked line fails no rule.

    Equivalent to ``error_reason IS NULL`` but written as a flat conjunction:
    filters on it stay small and fast, while a filter on the reason itself
    would carry the whole ordered rule chain.
    """
    ok = F.lit(True)
    for _, fails in _rules(F.col("width_expected_")):
        ok = ok & ~F.coalesce(fails, F.lit(False))
    return ok


def check_lines(data_lines: DataFrame, expected_width: Column | None = None) -> DataFrame:
    """Split, coerce and validate data lines.

    ``data_lines`` holds ``source_file, line_no, raw_line`` and, optionally,
    ``width_expected`` (the chosen feed's field count; ``expected_width`` or
    the sales width otherwise) and ``file_date``. Adds the split fields, the
    coerced ``ts``, ``quantity``, ``price``, ``positive``, the first failed
    rule as ``error_reason`` (null when valid), ``width_expected_`` (the
    width the rules used), and ``business_date`` and ``is_late``, which are
    meaningful on valid lines only.
    """
    if expected_width is None:
        expected_width = (
            F.col("width_expected")
            if "width_expected" in data_lines.columns
            else F.lit(SALES_WIDTH)
        )
    split = split_lines(data_lines)
    typed = split.select(
        "*",
        expected_width.alias("width_expected_"),
        parse_timestamp("ts_text").alias("ts"),
        parse_integer("quantity_text").alias("quantity"),
        parse_decimal("price_text").alias("price"),
        F.when(parse_decimal("price_text").isNotNull(), is_positive_number("price_text")).alias("positive"),
    )
    rules = _rules(F.col("width_expected_"))
    reason = F.when(rules[0][1], rules[0][0])
    for text, fails in rules[1:]:
        reason = reason.when(fails, text)
    checked = typed.withColumn("error_reason", reason)
    # The business date and late flag are read only on valid lines. They are
    # not guarded by the reason here: Spark would inline the whole rule chain
    # into each guard and evaluate it again per row.
    checked = checked.withColumn("business_date", F.to_date("ts"))
    if "file_date" in checked.columns:
        late = F.col("file_date").isNotNull() & (F.col("business_date") != F.col("file_date"))
        checked = checked.withColumn("is_late", F.coalesce(late, F.lit(False)))
    return checked


def width_check(checked: DataFrame) -> DataFrame:
    """Lines whose field count differs from the feed's width, with the reason text."""
    return checked.filter(F.col("width") != F.col("width_expected_")).select(
        *LINE_KEY, "raw_line", "error_reason"
    )


def quarantine_rows(
    checked: DataFrame, run_time: _dt.datetime, valid: Column | None = None
) -> DataFrame:
    """Every rejected line with its one reason, stamped with the run's time.

    ``valid`` tells valid lines apart; by default the rules are evaluated,
    but a stored reason column can be tested instead.
    """
    valid = line_is_valid() if valid is None else valid
    return checked.filter(~valid).select(
        *LINE_KEY,
        F.col("raw_line").alias("raw_data"),
        "error_reason",
        F.lit(run_time).cast("timestamp").alias("quarantined_at"),
    )


def normalize_valid_rows(
    checked: DataFrame, keep: tuple[str, ...] = (), valid: Column | None = None
) -> DataFrame:
    """Typed sales from the valid lines: trimmed keys, upper-case name, UTC business date."""
    valid = line_is_valid() if valid is None else valid
    return checked.filter(valid).select(
        *LINE_KEY,
        trim_spaces("transaction_id").alias("transaction_id"),
        F.col("ts").alias("timestamp"),
        "business_date",
        trim_spaces("store_id").alias("store_id"),
        trim_spaces("sku").alias("sku"),
        F.upper(trim_spaces("sku_name")).alias("sku_name"),
        "quantity",
        "price",
        *keep,
    )


def flag_late_rows(checked: DataFrame) -> DataFrame:
    """Valid rows with their file's date and whether the sale happened on another day."""
    return checked.filter(line_is_valid()).select(
        *LINE_KEY, "business_date", "file_date", "is_late"
    )


def unquarantined_lines(data_lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Data lines with no quarantine record at the same file and line number."""
    marked = quarantine.filter(F.col("line_no").isNotNull()).select(*LINE_KEY)
    return data_lines.join(marked, list(LINE_KEY), "left_anti")


def repair_prices(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines as data lines again, with each letter O in the price read as a zero.

    The price is all that follows the sixth comma. A line with further fields
    fails its width check whatever they hold.
    """
    before = F.substring_index("raw_data", ",", SALES_WIDTH - 1)
    price = F.substring(F.col("raw_data"), F.length(before) + 1, F.length("raw_data"))
    return quarantine.withColumn("raw_line", F.concat(before, F.translate(price, "Oo", "00")))
