"""Keeping the stored student table clean and current.

Loads append rows: a load appended twice leaves exact repeats, and a corrected result arrives as a
new row for the same student with a later ``loaded_at``. Exact repeats are removed with
``distinct()``, which Spark runs as a hash aggregation keyed by the whole row with partial
aggregation before the shuffle (deduplicating on a subset of columns would need ``first()`` of the
other columns, which forces a slower sort-based aggregation).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell.functions import utc_date
from scorewell.operators.dedup import latest_per_key, merge_latest
from scorewell.operators.validation import EDUCATION_LEVELS, GENDERS, LUNCH_TYPES, PREPARATION_COURSES
from scorewell.sources.catalog import TableStore


#: Per category column, the spellings that reports know.
KNOWN_CATEGORIES = {
    "gender": GENDERS,
    "parental_level_of_education": [*EDUCATION_LEVELS, "doctoral degree"],
    "lunch": LUNCH_TYPES,
    "test_preparation_course": PREPARATION_COURSES,
}
SCORES = ["math_score", "reading_score", "writing_score"]


def student_exact_dedup(students: DataFrame) -> DataFrame:
    """One copy of each distinct row; different loads of a student all stay."""
    return students.distinct()


STUDENT_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM student_scores"


def student_current(students: DataFrame) -> DataFrame:
    """Each student's row from the latest load."""
    return latest_per_key(students, ["student_id"], "loaded_at")


STUDENT_CURRENT_SQL = """
SELECT DISTINCT s.* FROM student_scores s
JOIN (SELECT student_id, max(loaded_at) AS loaded_at FROM student_scores GROUP BY student_id) m
  ON s.student_id = m.student_id AND s.loaded_at = m.loaded_at
"""


def student_history(students: DataFrame) -> DataFrame:
    """Every version of each student's row, with the period in which it was current.

    A load starts a version if it changes any column; ``valid_to`` is null for the current version.
    Both windows share one shuffle by student, so a task holds one student's loads at a time.
    """
    loads = Window.partitionBy("student_id").orderBy("loaded_at")
    values = [name for name in students.columns if name != "loaded_at"]
    state = F.struct(*values)
    versions = (
        students.withColumn("_changed", ~state.eqNullSafe(F.lag(state).over(loads)))
        .where("_changed")
        .withColumn("valid_to", F.lead("loaded_at").over(loads))
    )
    return versions.select(*values, F.col("loaded_at").alias("valid_from"), "valid_to")


STUDENT_HISTORY_SQL = """
WITH loads AS (
  SELECT *, row(school_code, gender, parental_level_of_education, lunch, test_preparation_course,
                math_score, reading_score, writing_score, exam_date) AS state
  FROM (SELECT DISTINCT * FROM student_scores)
), compared AS (
  SELECT *, row_number() OVER w AS n, lag(state) OVER w AS before
  FROM loads WINDOW w AS (PARTITION BY student_id ORDER BY loaded_at)
)
SELECT student_id, school_code, gender, parental_level_of_education, lunch, test_preparation_course,
       math_score, reading_score, writing_score, exam_date, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY student_id ORDER BY loaded_at) AS valid_to
FROM compared WHERE n = 1 OR state IS DISTINCT FROM before
"""


def _unified(value: Column) -> Column:
    """Without outer white space, letters A to Z in lower case, the apostrophe straight."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(value, F.lit(" \t\r\n\u00a0")), upper + "\u2019", upper.lower() + "'")


def students_cleaned(students: DataFrame) -> DataFrame:
    """Current rows with unified category spellings; unknown categories and impossible scores are null."""
    cleaned = {}
    for name, known in KNOWN_CATEGORIES.items():
        cleaned[name] = F.when(_unified(F.col(name)).isin(known), _unified(F.col(name)))
    for name in SCORES:
        cleaned[name] = F.when(F.col(name).between(0, 100), F.col(name))
    return student_current(students).withColumns(cleaned)


STUDENTS_CLEANED_SQL = """
WITH tidy AS (
  SELECT * REPLACE (
    replace(lower(trim(gender, e' \\t\\r\\n' || chr(160))), '\u2019', chr(39)) AS gender,
    replace(lower(trim(parental_level_of_education, e' \\t\\r\\n' || chr(160))), '\u2019', chr(39))
      AS parental_level_of_education,
    replace(lower(trim(lunch, e' \\t\\r\\n' || chr(160))), '\u2019', chr(39)) AS lunch,
    replace(lower(trim(test_preparation_course, e' \\t\\r\\n' || chr(160))), '\u2019', chr(39))
      AS test_preparation_course)
  FROM ({current})
)
SELECT * REPLACE (
  CASE WHEN gender IN ('female', 'male') THEN gender END AS gender,
  CASE WHEN parental_level_of_education IN (
    'master''s degree', 'bachelor''s degree', 'associate''s degree', 'some college', 'high school',
    'some high school', 'doctoral degree') THEN parental_level_of_education END AS parental_level_of_education,
  CASE WHEN lunch IN ('standard', 'free/reduced') THEN lunch END AS lunch,
  CASE WHEN test_preparation_course IN ('none', 'completed') THEN test_preparation_course END
    AS test_preparation_course,
  CASE WHEN math_score BETWEEN 0 AND 100 THEN math_score END AS math_score,
  CASE WHEN reading_score BETWEEN 0 AND 100 THEN reading_score END AS reading_score,
  CASE WHEN writing_score BETWEEN 0 AND 100 THEN writing_score END AS writing_score)
FROM tidy
""".format(current=STUDENT_CURRENT_SQL)


def late_score_loads(students: DataFrame, max_days: int = 30) -> DataFrame:
    """Distinct rows loaded more than ``max_days`` after the exam (UTC calendar days).

    The lateness filter runs before deduplication, so only late rows are shuffled.
    """
    days_late = F.datediff(utc_date("loaded_at"), F.col("exam_date"))
    late = students.select(
        "student_id", "school_code", "exam_date", "loaded_at", days_late.alias("days_late")
    ).where(F.col("days_late") > max_days)
    return late.distinct()


LATE_SCORE_LOADS_SQL = """
SELECT DISTINCT student_id, school_code, exam_date, loaded_at,
       CAST(date_diff('day', exam_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late
FROM student_scores
WHERE date_diff('day', exam_date, CAST(timezone('UTC', loaded_at) AS DATE)) > 30
"""


def upsert_students(store: TableStore, table: str, batch: DataFrame) -> int:
    """Merge a batch of loaded rows into the stored current-student table by ``student_id``.

    A batch row replaces the stored row when it was loaded later; new students are inserted; inside
    the batch the latest load wins. The merged table is written as a new version, so a run stopped
    part-way leaves the previous table readable, and running the same batch again changes nothing.
    Returns the stored row count.
    """
    if not store.exists(table):
        return store.replace(table, student_current(batch))
    current = store.read(table)
    merged = merge_latest(current, batch.select(*current.columns), ["student_id"], "loaded_at")
    return store.replace(table, merged)


def split_at(students: DataFrame, cut: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Rows loaded before ``cut`` and rows loaded at or after it."""
    before = F.col("loaded_at") < F.lit(cut)
    return students.where(before), students.where(~before)
