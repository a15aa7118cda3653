"""Materialising the dashboard's report tables in one re-runnable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.plans.reports import (
    LEVEL,
    join_lookup,
    regional_report_from_totals,
    salary_vs_scores_from_totals,
)
from scorewell.sources.catalog import TableStore

DASHBOARD_REPORTS = ["category_counts", "score_totals", "salary_vs_scores", "regional_report"]

_TOTALS = ["n_rows", "n_math", "sum_math", "n_reading", "sum_reading"]


def level_gender_totals(students: DataFrame) -> DataFrame:
    """Per education level and gender: rows, and non-null counts and sums of math and reading."""
    return students.groupBy(LEVEL, "gender").agg(
        F.count("*").alias("n_rows"),
        F.count("math_score").alias("n_math"),
        F.sum("math_score").alias("sum_math"),
        F.count("reading_score").alias("n_reading"),
        F.sum("reading_score").alias("sum_reading"),
    )


def refresh_dashboard(
    spark: SparkSession,
    store: TableStore,
    students: DataFrame,
    lookup: DataFrame,
    *,
    allow_schema_change: bool = False,
) -> DataFrame:
    """Write each dashboard report as its own stored table and return ``report, n_rows``.

    The student table is scanned once: it is reduced to totals per education level and gender (a
    few dozen rows, cached), from which every report is derived. The student-lookup join is
    computed once on the per-level totals and shared by the two reports that need it. Each table is
    replaced through a new version, so the job can be re-run in the same or a new session.
    """
    totals = level_gender_totals(students).cache()
    try:
        per_level = totals.groupBy(LEVEL).agg(*[F.sum(c).alias(c) for c in _TOTALS])
        joined = join_lookup(per_level, lookup).cache()
        reports = {
            "category_counts": per_level.select(LEVEL, F.col("n_rows").alias("count")).orderBy(
                F.desc("count"), F.asc_nulls_last(LEVEL)
            ),
            "score_totals": totals.select(
                LEVEL, "gender", F.col("sum_math").alias("Total_Math")
            ).orderBy(F.desc_nulls_last(LEVEL), F.desc_nulls_last("Total_Math"), F.asc("gender")),
            "salary_vs_scores": salary_vs_scores_from_totals(joined),
            "regional_report": regional_report_from_totals(joined),
        }
        counts = [
            (name, store.replace(name, df, allow_schema_change=allow_schema_change))
            for name, df in reports.items()
        ]
        joined.unpersist()
    finally:
        totals.unpersist()
    return spark.createDataFrame(counts, "report string, n_rows bigint")


DASHBOARD_REFRESH_SQL = """
SELECT 'category_counts' AS report,
       CAST((SELECT count(*) FROM (SELECT DISTINCT parental_level_of_education FROM student_scores)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'score_totals',
       CAST((SELECT count(*) FROM (SELECT DISTINCT parental_level_of_education, gender FROM student_scores)) AS BIGINT)
UNION ALL
SELECT 'salary_vs_scores',
       CAST((SELECT count(*) FROM (SELECT DISTINCT p.city, p.avg_salary_pln FROM student_scores s
             JOIN parent_regions p ON s.parental_level_of_education = p.parental_level_of_education)) AS BIGINT)
UNION ALL
SELECT 'regional_report',
       CAST((SELECT count(*) FROM (SELECT DISTINCT p.voivodeship, p.city FROM student_scores s
             JOIN parent_regions p ON s.parental_level_of_education = p.parental_level_of_education)) AS BIGINT)
"""
