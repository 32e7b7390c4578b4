"""The date a sales file stands for, derived from its name."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import BASE_DATE, FILE_DAY_PATTERN


def file_date(
    name: Column | str,
    base_date: _dt.date = BASE_DATE,
    pattern: str = FILE_DAY_PATTERN,
) -> Column:
    """Day N in the name is ``base_date`` plus N-1 days; null for other names.

    The whole name must match ``pattern`` (case-sensitive), whose first group
    holds the decimal day number; leading zeros are allowed.
    """
    c = F.col(name) if isinstance(name, str) else name
    day = F.regexp_extract(c, pattern, 1)
    offset = day.try_cast("int") - F.lit(1)
    return F.when(c.rlike(pattern) & (day != ""), F.date_add(F.lit(base_date), offset))
