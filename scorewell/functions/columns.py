"""Column expressions for dates and missing values.

All of them are built from Spark's own functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def year_start(as_of: _dt.date) -> _dt.date:
    """1 January of the year of ``as_of``; the start of a year-to-date range."""
    return _dt.date(as_of.year, 1, 1)


def iso_date_text(d: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM-dd")


def is_missing(c: Column | str) -> Column:
    """True when a value is null, or NaN for floating-point values."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def all_missing(columns: list[str]) -> Column:
    """True when every listed column is null (or NaN)."""
    return reduce(lambda a, b: a & b, [is_missing(c) for c in columns])
