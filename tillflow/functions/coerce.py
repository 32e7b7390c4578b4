"""Guarded coercions of text fields to typed values.

A bare ``try_cast`` accepts more than the feed allows (Spark reads ``2026``
as a timestamp and ``\\t3`` as a number), so each cast runs only on text
that first matches the accepted literal form. Anything else becomes null,
which the validation rules turn into a quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.text import trim_spaces

# Accepted literal forms, applied to the field trimmed of spaces. ``\z`` is the very end, where ``$`` also
# stands before a last line end.
INT_RE = r"^[+-]?[0-9]+\z"
DEC_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TS_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]"
    r"(:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}(:[0-9]{2})?)?)?)?\z"
)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_integer(col: Column | str) -> Column:
    """32-bit integer, or null when blank, fractional, non-decimal or out of range."""
    t = trim_spaces(_col(col))
    return F.when(t.rlike(INT_RE), t.try_cast("int"))


def parse_decimal(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal rounded half away from zero, or null when malformed or too large."""
    t = trim_spaces(_col(col))
    return F.when(t.rlike(DEC_RE), t.try_cast(f"decimal({precision},{scale})"))


def is_positive_number(col: Column | str) -> Column:
    """Whether the unrounded decimal text is above zero; null when malformed.

    Decided on the text itself (no minus sign and a nonzero mantissa digit),
    so a tiny positive value such as ``0.004`` or ``1e-30`` counts as positive
    even though it rounds to zero.
    """
    t = trim_spaces(_col(col))
    mantissa = F.regexp_extract(t, r"^[+-]?([0-9.]*)", 1)
    return F.when(t.rlike(DEC_RE), (~t.startswith("-")) & mantissa.rlike("[1-9]"))


def parse_timestamp(col: Column | str) -> Column:
    """ISO date or date-time as an instant; no offset means UTC (session zone)."""
    t = trim_spaces(_col(col))
    return F.when(t.rlike(TS_RE), t.try_cast("timestamp"))
