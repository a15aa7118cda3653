"""Column expressions shared by the jobs."""

from scorewell.functions.columns import (
    all_missing,
    is_missing,
    iso_date_text,
    nan_to_null,
    utc_date,
    year_start,
)

__all__ = ["all_missing", "is_missing", "iso_date_text", "nan_to_null", "utc_date", "year_start"]
