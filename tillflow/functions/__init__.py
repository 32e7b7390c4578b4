"""Column-level helpers: text handling, guarded coercions and file dates.

Every helper maps ``Column -> Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from tillflow.functions.coerce import (
    is_positive_number,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from tillflow.functions.dates import file_date
from tillflow.functions.text import drop_bom, split_fields, strip_whitespace, trim_spaces

__all__ = [
    "drop_bom",
    "file_date",
    "is_positive_number",
    "parse_decimal",
    "parse_integer",
    "parse_timestamp",
    "split_fields",
    "strip_whitespace",
    "trim_spaces",
]
