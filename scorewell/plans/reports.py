"""Reports over the stored student table and the parental-education lookup.

Every report is a ``DataFrame -> DataFrame`` function. Reports that need the lookup first reduce the
student table to one row per education level (a map-side partial aggregation, so the shuffle carries
a few rows per task) and join those totals to the lookup. The join then touches a handful of rows
whatever the size of either side, and a level holding a third of all students costs nothing extra.

The ``*_SQL`` constants state the same results in plain SQL over tables named like the inputs; the
tests compare each report with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewell.operators.joins import lookup_join

LEVEL = "parental_level_of_education"

# The parental education levels that count as a university degree.
DEGREE_LEVELS = ["bachelor's degree", "master's degree"]


# -- single-table reports ----------------------------------------------------------------------


def category_counts(students: DataFrame) -> DataFrame:
    """Rows per education level (null is a level of its own), largest count first."""
    return (
        students.groupBy(LEVEL)
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_last(LEVEL))
    )


CATEGORY_COUNTS_SQL = """
SELECT parental_level_of_education, CAST(count(*) AS BIGINT) AS count
FROM student_scores
GROUP BY parental_level_of_education
ORDER BY count DESC, parental_level_of_education ASC NULLS LAST
"""


def score_totals(students: DataFrame) -> DataFrame:
    """Sum of math scores per education level and gender; level then total, both descending."""
    return (
        students.groupBy(LEVEL, "gender")
        .agg(F.sum("math_score").alias("Total_Math"))
        .orderBy(F.desc_nulls_last(LEVEL), F.desc_nulls_last("Total_Math"), F.asc("gender"))
    )


SCORE_TOTALS_SQL = """
SELECT parental_level_of_education, gender, CAST(sum(math_score) AS BIGINT) AS Total_Math
FROM student_scores
GROUP BY parental_level_of_education, gender
ORDER BY parental_level_of_education DESC NULLS LAST, Total_Math DESC NULLS LAST, gender ASC NULLS FIRST
"""


def degree_cohort(students: DataFrame, levels: list[str] = DEGREE_LEVELS) -> DataFrame:
    """Students whose parents' level is exactly one of ``levels``; the filter reaches the scan."""
    return students.where(F.col(LEVEL).isin(levels))


DEGREE_COHORT_SQL = """
SELECT * FROM student_scores
WHERE parental_level_of_education IN ('bachelor''s degree', 'master''s degree')
"""


def high_performers(students: DataFrame, gender: str) -> DataFrame:
    """Students of one gender with no preparation course and a math score above 80."""
    return students.where(
        (F.col("gender") == gender)
        & (F.col("test_preparation_course") == "none")
        & (F.col("math_score") > 80)
    )


HIGH_PERFORMERS_FEMALE_SQL = """
SELECT * FROM student_scores
WHERE gender = 'female' AND test_preparation_course = 'none' AND math_score > 80
"""

HIGH_PERFORMERS_MALE_SQL = HIGH_PERFORMERS_FEMALE_SQL.replace("'female'", "'male'")


def high_performer_counts(students: DataFrame) -> DataFrame:
    """High performers (female or male, no preparation course, math above 80) per school and gender."""
    qualifying = students.where(
        F.col("gender").isin("female", "male")
        & (F.col("test_preparation_course") == "none")
        & (F.col("math_score") > 80)
    )
    return qualifying.groupBy("school_code", "gender").agg(F.count("*").alias("n_rows"))


HIGH_PERFORMER_COUNTS_SQL = """
SELECT school_code, gender, CAST(count(*) AS BIGINT) AS n_rows
FROM student_scores
WHERE gender IN ('female', 'male') AND test_preparation_course = 'none' AND math_score > 80
GROUP BY school_code, gender
"""


def _rounded_means(columns: list[tuple[str, str]]) -> list:
    return [F.round(F.avg(src), 1).alias(dst) for src, dst in columns]


_SCORE_MEANS = [
    ("math_score", "Avg_Math_Score"),
    ("reading_score", "Avg_Reading_Score"),
    ("writing_score", "Avg_Writing_Score"),
]


def school_report(students: DataFrame) -> DataFrame:
    """Per school: rows, distinct students and mean scores rounded to one place.

    The distinct count is planned by Spark as a first aggregation on (school, student), so the
    school that holds a tenth of all rows is spread over many tasks before its final count.
    """
    return students.groupBy("school_code").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("student_id").alias("n_students"),
        *_rounded_means(_SCORE_MEANS),
    )


SCHOOL_REPORT_SQL = """
SELECT school_code, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT student_id) AS BIGINT) AS n_students,
       round(avg(math_score), 1) AS Avg_Math_Score,
       round(avg(reading_score), 1) AS Avg_Reading_Score,
       round(avg(writing_score), 1) AS Avg_Writing_Score
FROM student_scores GROUP BY school_code
"""


def prep_course_effect(students: DataFrame) -> DataFrame:
    """Rows and mean scores per preparation course and lunch type."""
    return students.groupBy("test_preparation_course", "lunch").agg(
        F.count("*").alias("n_rows"), *_rounded_means(_SCORE_MEANS)
    )


PREP_COURSE_EFFECT_SQL = """
SELECT test_preparation_course, lunch, CAST(count(*) AS BIGINT) AS n_rows,
       round(avg(math_score), 1) AS Avg_Math_Score,
       round(avg(reading_score), 1) AS Avg_Reading_Score,
       round(avg(writing_score), 1) AS Avg_Writing_Score
FROM student_scores GROUP BY test_preparation_course, lunch
"""


def top_schools_by_math(students: DataFrame, n: int = 10, min_scores: int = 30) -> DataFrame:
    """The ``n`` schools with the highest mean math score among those with ``min_scores`` scores.

    The top-``n`` is taken by Spark's bounded ``TakeOrderedAndProject``; ranks are numbered over
    those ``n`` rows only.
    """
    per_school = (
        students.groupBy("school_code")
        .agg(F.avg("math_score").alias("avg_math"), F.count("math_score").alias("n_math"))
        .where(F.col("n_math") >= min_scores)
    )
    order = [F.desc("avg_math"), F.asc("school_code")]
    top = per_school.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "school_code",
        "avg_math",
        "n_math",
    )


TOP_SCHOOLS_BY_MATH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_math DESC, school_code ASC) AS INTEGER) AS rank,
       school_code, avg_math, n_math
FROM (
  SELECT school_code, avg(math_score) AS avg_math, CAST(count(math_score) AS BIGINT) AS n_math
  FROM student_scores GROUP BY school_code HAVING count(math_score) >= 30
)
ORDER BY avg_math DESC, school_code ASC
LIMIT 10
"""


def category_values_profile(
    students: DataFrame,
    columns: tuple[str, ...] = ("gender", LEVEL, "lunch", "test_preparation_course"),
) -> DataFrame:
    """Every distinct value (null included) of each categorical column with its row count.

    One ``unpivot`` turns the columns into (column_name, value) pairs and one aggregation counts
    them, with partial counts combined map-side.
    """
    pairs = students.select(*columns).unpivot([], list(columns), "column_name", "value")
    return pairs.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


CATEGORY_VALUES_PROFILE_SQL = """
SELECT 'gender' AS column_name, gender AS value, CAST(count(*) AS BIGINT) AS n_rows
FROM student_scores GROUP BY gender
UNION ALL
SELECT 'parental_level_of_education', parental_level_of_education, CAST(count(*) AS BIGINT)
FROM student_scores GROUP BY parental_level_of_education
UNION ALL
SELECT 'lunch', lunch, CAST(count(*) AS BIGINT) FROM student_scores GROUP BY lunch
UNION ALL
SELECT 'test_preparation_course', test_preparation_course, CAST(count(*) AS BIGINT)
FROM student_scores GROUP BY test_preparation_course
"""


# -- reports that use the lookup ---------------------------------------------------------------


def level_totals(students: DataFrame) -> DataFrame:
    """Per education level: rows and non-null counts and sums of math and reading scores."""
    return students.groupBy(LEVEL).agg(
        F.count("*").alias("n_rows"),
        F.count("math_score").alias("n_math"),
        F.sum("math_score").alias("sum_math"),
        F.count("reading_score").alias("n_reading"),
        F.sum("reading_score").alias("sum_reading"),
    )


def join_lookup(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach lookup rows to per-level totals; null and unmatched levels drop out."""
    return totals.join(lookup, on=LEVEL, how="inner")


def _mean(sum_col: str, n_col: str):
    return F.try_divide(F.sum(sum_col), F.sum(n_col))


def enriched_scores(students: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each student row with its level's city and salary (exact-match inner join)."""
    joined = lookup_join(students, lookup, LEVEL)
    return joined.select(LEVEL, "city", "avg_salary_pln", "math_score", "reading_score")


ENRICHED_SCORES_SQL = """
SELECT s.parental_level_of_education, p.city, p.avg_salary_pln, s.math_score, s.reading_score
FROM student_scores s JOIN parent_regions p
  ON s.parental_level_of_education = p.parental_level_of_education
"""


def salary_vs_scores_from_totals(joined_totals: DataFrame) -> DataFrame:
    """``salary_vs_scores`` from level totals already joined to the lookup."""
    return (
        joined_totals.groupBy("city", "avg_salary_pln")
        .agg(
            F.round(_mean("sum_math", "n_math"), 1).alias("Avg_Math_Score"),
            F.round(_mean("sum_reading", "n_reading"), 1).alias("Avg_Reading_Score"),
        )
        .orderBy(F.asc("avg_salary_pln"), F.asc("city"))
    )


def salary_vs_scores(students: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean math and reading score per city and salary of matched students, lowest salary first."""
    return salary_vs_scores_from_totals(join_lookup(level_totals(students), lookup))


SALARY_VS_SCORES_SQL = """
SELECT p.city, p.avg_salary_pln,
       round(avg(s.math_score), 1) AS Avg_Math_Score,
       round(avg(s.reading_score), 1) AS Avg_Reading_Score
FROM student_scores s JOIN parent_regions p
  ON s.parental_level_of_education = p.parental_level_of_education
GROUP BY p.city, p.avg_salary_pln
ORDER BY p.avg_salary_pln ASC, p.city ASC
"""


def regional_report_from_totals(joined_totals: DataFrame) -> DataFrame:
    """``regional_report`` from level totals already joined to the lookup."""
    weighted_salary = F.sum(F.col("avg_salary_pln") * F.col("n_rows"))
    return (
        joined_totals.groupBy("voivodeship", "city")
        .agg(
            F.round(_mean("sum_math", "n_math"), 1).alias("Avg_Math_Score"),
            F.round(F.try_divide(weighted_salary, F.sum("n_rows")), 0).alias("Avg_Salary_PLN"),
            F.sum("n_math").alias("Student_Count"),
        )
        .orderBy(F.desc_nulls_last("Avg_Math_Score"), F.asc("voivodeship"), F.asc("city"))
    )


def regional_report(students: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per province and city: mean math, student-weighted mean salary, count of math scores."""
    return regional_report_from_totals(join_lookup(level_totals(students), lookup))


REGIONAL_REPORT_SQL = """
SELECT p.voivodeship, p.city,
       round(avg(s.math_score), 1) AS Avg_Math_Score,
       round(avg(p.avg_salary_pln), 0) AS Avg_Salary_PLN,
       CAST(count(s.math_score) AS BIGINT) AS Student_Count
FROM student_scores s JOIN parent_regions p
  ON s.parental_level_of_education = p.parental_level_of_education
GROUP BY p.voivodeship, p.city
ORDER BY Avg_Math_Score DESC NULLS LAST, p.voivodeship ASC, p.city ASC
"""


def unmatched_lookup_keys(students: DataFrame, lookup: DataFrame) -> DataFrame:
    """Education-level values (null included) that have no exact match in the lookup, with row counts."""
    counts = students.groupBy(LEVEL).agg(F.count("*").alias("n_rows"))
    keys = lookup.select(LEVEL)
    return counts.join(keys, on=LEVEL, how="left_anti")


UNMATCHED_LOOKUP_KEYS_SQL = """
SELECT parental_level_of_education, CAST(count(*) AS BIGINT) AS n_rows
FROM student_scores s
WHERE NOT EXISTS (
  SELECT 1 FROM parent_regions p
  WHERE p.parental_level_of_education = s.parental_level_of_education)
GROUP BY parental_level_of_education
"""


def gender_gap_by_region(students: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per province: mean math score of female and of male students and male minus female."""
    per_level = (
        students.where(F.col("gender").isin("female", "male"))
        .groupBy(LEVEL)
        .agg(
            *[
                agg(F.when(F.col("gender") == g, F.col("math_score"))).alias(f"{name}_{g}")
                for g in ("female", "male")
                for name, agg in (("n", F.count), ("s", F.sum))
            ]
        )
    )
    joined = per_level.join(lookup, on=LEVEL, how="inner")
    result = joined.groupBy("voivodeship").agg(
        F.try_divide(F.sum("s_female"), F.sum("n_female")).alias("female_avg_math"),
        F.try_divide(F.sum("s_male"), F.sum("n_male")).alias("male_avg_math"),
    )
    return result.withColumn("gap", F.col("male_avg_math") - F.col("female_avg_math"))


GENDER_GAP_BY_REGION_SQL = """
SELECT p.voivodeship,
       avg(CASE WHEN s.gender = 'female' THEN s.math_score END) AS female_avg_math,
       avg(CASE WHEN s.gender = 'male' THEN s.math_score END) AS male_avg_math,
       avg(CASE WHEN s.gender = 'male' THEN s.math_score END)
         - avg(CASE WHEN s.gender = 'female' THEN s.math_score END) AS gap
FROM student_scores s JOIN parent_regions p
  ON s.parental_level_of_education = p.parental_level_of_education
WHERE s.gender IN ('female', 'male')
GROUP BY p.voivodeship
"""


def school_month_trend(students: DataFrame) -> DataFrame:
    """Per school and exam month: rows and mean scores rounded to one place, to follow schools."""
    month = F.trunc("exam_date", "month").alias("exam_month")
    return students.groupBy("school_code", month).agg(
        F.count("*").alias("n_rows"), *_rounded_means(_SCORE_MEANS)
    )


SCHOOL_MONTH_TREND_SQL = """
SELECT school_code, CAST(date_trunc('month', exam_date) AS DATE) AS exam_month,
       CAST(count(*) AS BIGINT) AS n_rows,
       round(avg(math_score), 1) AS Avg_Math_Score,
       round(avg(reading_score), 1) AS Avg_Reading_Score,
       round(avg(writing_score), 1) AS Avg_Writing_Score
FROM student_scores GROUP BY school_code, exam_month
"""


STUDENT_TABLE_SQL = "SELECT * FROM student_scores"

SCORE_COLUMNS_SQL = """
SELECT gender, lunch, parental_level_of_education, test_preparation_course,
       math_score, reading_score, writing_score
FROM student_scores
"""
