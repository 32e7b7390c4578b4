"""Text helpers for raw feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a line strip removes at both ends: the Unicode White_Space set
# plus the four ASCII separators U+001C..U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BOM = "\ufeff"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, CR, LF, Unicode)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def drop_bom(col: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^" + BOM, "")


def split_fields(col: Column | str) -> Column:
    """Split on every comma; quotes mean nothing and trailing empty fields count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ",", -1)
