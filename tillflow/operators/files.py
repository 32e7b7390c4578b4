"""File-level operators: which delivered files a load takes, and how.

All inputs here are per-file tables (one row per delivered file, or per
registered feed), which are small next to the line tables. The one theta
join, routing names to registry patterns, broadcasts the registry only
after checking its size.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import file_date
from tillflow.functions.text import drop_bom, split_fields, strip_whitespace
from tillflow.schemas import BASE_DATE, FILE_DAY_PATTERN, SUCCESS

# Largest registry broadcast in one piece; a larger registry is routed in
# hash-separated pieces of about this size, each broadcast on its own.
REGISTRY_BROADCAST_ROWS = 10_000


def is_listed(name: Column, size: Column) -> Column:
    """A directory listing takes lower-case ``.csv`` names that are not hidden or empty."""
    return (
        name.endswith(".csv")
        & (size > 0)
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def list_feed_files(files: DataFrame) -> DataFrame:
    """Delivered files a load may take; extra columns of ``files`` are kept."""
    return files.filter(is_listed(F.col("file_name"), F.col("file_size")))


def feed_rules(registry: DataFrame) -> DataFrame:
    """Each registered pattern with its ordered header columns and field count."""
    cols = split_fields("expected_cols")
    return registry.select(
        "pattern",
        cols.alias("expected_columns"),
        F.size(cols).cast("int").alias("width"),
        "description",
    )


def _route_piece(listed: DataFrame, rules: DataFrame) -> DataFrame:
    anchored = F.concat(F.lit("^(?:"), F.col("r.pattern"), F.lit(")"))
    matched = listed.alias("f").join(
        F.broadcast(rules.alias("r")),
        F.regexp_like(F.col("f.file_name"), anchored),
        "inner",
    )
    return matched.select(
        F.col("f.file_path").alias("file_path"),
        F.struct(
            F.col("r.pattern").alias("pattern"),
            F.col("r.expected_columns").alias("expected_columns"),
            F.col("r.width").alias("width"),
        ).alias("rule"),
    )


def route_files(
    listed: DataFrame,
    registry: DataFrame,
    broadcast_rows: int = REGISTRY_BROADCAST_ROWS,
) -> DataFrame:
    """Match each listed file to the smallest pattern that matches the start of its name.

    Adds ``pattern``, ``expected_columns`` and ``width``; all three are null
    for a file no feed accepts. Other columns of ``listed`` are kept.
    """
    rules = feed_rules(registry).select("pattern", "expected_columns", "width")
    n_rules = rules.count()
    pieces = max(1, -(-n_rules // broadcast_rows))
    if pieces == 1:
        matches = _route_piece(listed, rules)
    else:
        bucket = F.pmod(F.xxhash64("pattern"), F.lit(pieces))
        keyed = rules.withColumn("_piece", bucket)
        matches = None
        for i in range(pieces):
            part = _route_piece(listed, keyed.filter(F.col("_piece") == i).drop("_piece"))
            matches = part if matches is None else matches.unionByName(part)
    best = matches.groupBy("file_path").agg(F.min("rule").alias("rule"))
    return listed.join(best, "file_path", "left").select(
        *listed.columns,
        F.col("rule.pattern").alias("pattern"),
        F.col("rule.expected_columns").alias("expected_columns"),
        F.col("rule.width").alias("width"),
    )


def current_ledger(ledger: DataFrame) -> DataFrame:
    """One ledger row per file path; if a path repeats, its latest record wins."""
    order = F.struct(
        F.coalesce("ingested_at", "started_at").alias("t"),
        F.col("started_at"),
        F.col("status"),
    )
    cols = [c for c in ledger.columns if c != "file_path"]
    latest = F.max_by(F.struct(*cols), order)
    return ledger.groupBy("file_path").agg(latest.alias("r")).select("file_path", "r.*")


def skip_loaded_files(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Routed files still to load: not recorded ``SUCCESS`` at the same path and size.

    Adds ``ledger_status`` and ``ledger_size`` from the file's ledger row
    (null when it has none). Unknown files (no pattern) are dropped here.
    """
    led = current_ledger(ledger).select(
        "file_path",
        F.col("status").alias("ledger_status"),
        F.col("file_size").alias("ledger_size"),
    )
    known = routed.filter(F.col("pattern").isNotNull())
    joined = known.join(led, "file_path", "left")
    loaded = (F.col("ledger_status") == SUCCESS) & (F.col("ledger_size") == F.col("file_size"))
    return joined.filter(~F.coalesce(loaded, F.lit(False)))


def header_lines(lines: DataFrame) -> DataFrame:
    """Line 1 of every file, one row per file (repeated copies collapse)."""
    return (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file_path")
        .agg(F.max("raw_line").alias("header_line"))
    )


def check_headers(routed: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each routed file's first line with its feed's expected header.

    ``got`` is line 1 with one leading byte-order mark removed, stripped of
    whitespace at both ends and split on every comma. ``header_ok`` needs the
    exact same columns in order, case and inner spacing; a file without a
    line 1 is not ok. Columns of ``routed`` are kept.
    """
    got = split_fields(strip_whitespace(drop_bom(F.col("header_line"))))
    known = routed.filter(F.col("pattern").isNotNull())
    joined = known.join(header_lines(lines), "file_path", "left")
    return joined.select(
        *known.columns,
        F.when(F.col("header_line").isNotNull(), got).alias("got"),
        F.coalesce(got == F.col("expected_columns"), F.lit(False)).alias("header_ok"),
    )


def with_file_date(
    files: DataFrame,
    name_col: str = "file_name",
    base_date: _dt.date = BASE_DATE,
    pattern: str = FILE_DAY_PATTERN,
) -> DataFrame:
    """Add ``file_date``, the day the file's name stands for (null when none)."""
    return files.withColumn("file_date", file_date(F.col(name_col), base_date, pattern))


def accepted_files(
    files: DataFrame,
    registry: DataFrame,
    lines: DataFrame,
    base_date: _dt.date = BASE_DATE,
) -> DataFrame:
    """Files a one-batch load from empty takes: listed, routed, header ok.

    Columns: ``file_path, file_name, file_size, pattern, width, file_date``.
    """
    listed = list_feed_files(files.select("file_path", "file_name", "file_size"))
    routed = route_files(listed, registry)
    checked = check_headers(routed, lines).filter("header_ok")
    return with_file_date(
        checked.select("file_path", "file_name", "file_size", "pattern", "width"),
        base_date=base_date,
    )


def register_feeds(registry: DataFrame, registrations: DataFrame) -> DataFrame:
    """The registry after adding new feeds; an existing pattern changes nothing.

    ``registrations`` holds ``pattern, expected_cols, description`` and an
    optional ``seq`` giving their order: a pattern registered twice in one
    call keeps its first registration. Patterns compare as exact text.
    """
    cols = ["pattern", "expected_cols", "description"]
    seq = F.col("seq") if "seq" in registrations.columns else F.lit(0)
    first = (
        registrations.select(*cols, seq.cast("long").alias("seq"))
        .groupBy("pattern")
        .agg(F.min_by(F.struct("expected_cols", "description"), "seq").alias("r"))
        .select("pattern", "r.expected_cols", "r.description")
    )
    new = first.join(registry.select("pattern"), "pattern", "left_anti")
    return registry.select(*cols).unionByName(new)
