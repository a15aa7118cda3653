"""Checking uploaded score-file lines against the file layout.

An upload arrives as one row per line (``file_id, line_no, line``). Line 1 is the header; every other
non-empty line must hold eight comma-separated fields in this order:

    gender, race/ethnicity, parental level of education, lunch, test preparation course,
    math score, reading score, writing score

The checks are column expressions (split, array access, ``translate``), so validation of a whole
upload history is one map-only pass with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The header line of a score upload, as schools send it.
SCORE_FILE_HEADER = (
    "gender,race/ethnicity,parental level of education,lunch,test preparation course,"
    "math score,reading score,writing score"
)

# Column names of a loaded upload: the header with spaces replaced by underscores.
SCORE_FILE_COLUMNS = [
    "gender",
    "race/ethnicity",
    "parental_level_of_education",
    "lunch",
    "test_preparation_course",
    "math_score",
    "reading_score",
    "writing_score",
]

# Accepted category values, compared exactly (case-sensitive, no trimming).
GENDERS = ["female", "male"]
# The six parental education levels of the parent-demographics lookup.
EDUCATION_LEVELS = [
    "master's degree",
    "bachelor's degree",
    "associate's degree",
    "some college",
    "high school",
    "some high school",
]
LUNCH_TYPES = ["standard", "free/reduced"]
PREPARATION_COURSES = ["none", "completed"]

# Failure reasons, in the order they are tested; a line gets the first that applies.
REASON_FIELD_COUNT = "field_count"
REASON_CATEGORY = "category"
REASON_SCORE = "score"

_FIELD_COUNT = len(SCORE_FILE_COLUMNS)


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return, left by files written with CRLF line ends."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line without a trailing CR, split on commas, wrapping quotes removed."""
    raw = F.split(strip_carriage_return(F.col("line")), ",", -1)
    return lines.withColumn(
        "fields",
        F.transform(
            raw,
            lambda f: F.when(
                f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                f.substr(F.lit(2), F.length(f) - 2),
            ).otherwise(f),
        ),
    )


def failure_reason(fields: Column) -> Column:
    """The first failing check of a split data line, or null when the line is valid."""

    def field(i: int) -> Column:
        return F.get(fields, i)

    def score_ok(i: int) -> Column:
        text = field(i)
        digits_only = (F.length(text) > 0) & (
            F.length(F.translate(text, "0123456789", "")) == 0
        )
        value = F.when(digits_only, text).try_cast("decimal(38,0)")
        return F.coalesce(digits_only & (value <= F.lit(100)), F.lit(False))

    category_ok = (
        field(0).isin(GENDERS)
        & field(2).isin(EDUCATION_LEVELS)
        & field(3).isin(LUNCH_TYPES)
        & field(4).isin(PREPARATION_COURSES)
    )
    scores_ok = score_ok(5) & score_ok(6) & score_ok(7)
    return (
        F.when(F.size(fields) != _FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
        .when(~F.coalesce(category_ok, F.lit(False)), F.lit(REASON_CATEGORY))
        .when(~scores_ok, F.lit(REASON_SCORE))
    )


def data_lines(uploads: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return uploads.where((F.col("line_no") > 1) & (F.col("line") != ""))


def check_lines(uploads: DataFrame) -> DataFrame:
    """Every data line with ``fields`` and ``reason`` (null when the line passes)."""
    return split_fields(data_lines(uploads)).withColumn("reason", failure_reason(F.col("fields")))


def typed_scores(checked: DataFrame) -> DataFrame:
    """Passing lines as a score table: the eight upload columns, scores as integers.

    ``file_id`` and ``line_no`` are kept at the end so every loaded row can be traced to its upload.
    """
    good = checked.where(F.col("reason").isNull())
    cols = []
    for i, name in enumerate(SCORE_FILE_COLUMNS):
        c = F.get(F.col("fields"), i)
        if name.endswith("_score"):
            c = c.cast("int")
        cols.append(c.alias(name))
    return good.select(*cols, "file_id", "line_no")
