"""Score statistics: summaries, histograms, correlation, a least-squares fit, distinct counts, quantiles.

All of them are single aggregations with partial (map-side) state, so a hot school or level costs
one more partial buffer, never one overloaded task. Where Spark has a numerically stable aggregate
(``stddev_samp``, ``covar_samp``, ``var_pop``), the formulas are written in terms of it rather than
in raw sums of squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewell.plans.reports import LEVEL


def score_summary_stats(students: DataFrame) -> DataFrame:
    """Per education level: count, min, max, mean and sample standard deviation of math scores."""
    m = F.col("math_score")
    return students.groupBy(LEVEL).agg(
        F.count(m).alias("n_math"),
        F.min(m).alias("min_math"),
        F.max(m).alias("max_math"),
        F.avg(m).alias("mean_math"),
        F.stddev_samp(m).alias("sd_math"),
    )


SCORE_SUMMARY_STATS_SQL = """
SELECT parental_level_of_education, CAST(count(math_score) AS BIGINT) AS n_math,
       min(math_score) AS min_math, max(math_score) AS max_math,
       avg(math_score) AS mean_math, stddev_samp(math_score) AS sd_math
FROM student_scores GROUP BY parental_level_of_education
"""


def score_histogram(students: DataFrame, column: str = "math_score") -> DataFrame:
    """Rows per gender and ten-point band of a score; 100 joins band 90, out-of-range rows are left out."""
    s = F.col(column)
    band = F.least(F.floor(s / 10) * 10, F.lit(90)).cast("int")
    in_range = students.where(s.between(0, 100))
    return in_range.groupBy("gender", band.alias("band")).agg(F.count("*").alias("n_rows"))


SCORE_HISTOGRAM_SQL = """
SELECT gender, CAST(least(floor(math_score / 10) * 10, 90) AS INTEGER) AS band,
       CAST(count(*) AS BIGINT) AS n_rows
FROM student_scores WHERE math_score BETWEEN 0 AND 100
GROUP BY gender, band
"""


def salary_score_correlation(students: DataFrame, lookup: DataFrame) -> DataFrame:
    """Pearson correlation of lookup salary and math score over matched students with a math score.

    Students are first reduced per education level to their count, mean and centred sum of squares
    (``var_pop * n``); the salary is constant within a level. The totals over all students follow
    from the decomposition of sums of squares into within-level and between-level parts, so the
    result is exact and stable while only a few rows ever meet the lookup.
    """
    m = F.col("math_score")
    per_level = (
        students.where(m.isNotNull())
        .groupBy(LEVEL)
        .agg(
            F.count(m).alias("n"),
            F.avg(m).alias("mean_y"),
            (F.var_pop(m) * F.count(m)).alias("m2_y"),
        )
    )
    joined = per_level.join(lookup, on=LEVEL, how="inner").select(
        "n", "mean_y", "m2_y", F.col("avg_salary_pln").cast("double").alias("x")
    )
    everything = Window.partitionBy()
    n_all = F.sum("n").over(everything)
    centred = joined.select(
        "n",
        "m2_y",
        (F.col("x") - F.sum(F.col("n") * F.col("x")).over(everything) / n_all).alias("dx"),
        (F.col("mean_y") - F.sum(F.col("n") * F.col("mean_y")).over(everything) / n_all).alias("dy"),
    )
    sums = centred.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.sum(F.col("n") * F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("n") * F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("m2_y") + F.col("n") * F.col("dy") * F.col("dy")).alias("syy"),
    )
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    pearson = F.when(defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return sums.select("n", pearson.alias("pearson"))


SALARY_SCORE_CORRELATION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(p.avg_salary_pln) > 0 AND var_pop(s.math_score) > 0
            THEN corr(p.avg_salary_pln, s.math_score) END AS pearson
FROM student_scores s JOIN parent_regions p
  ON s.parental_level_of_education = p.parental_level_of_education
WHERE s.math_score IS NOT NULL
"""


def math_score_linear_fit(students: DataFrame) -> DataFrame:
    """Least-squares fit of math score on reading and writing scores, with its R squared.

    The normal equations are solved in centred form from sample covariances, which Spark
    aggregates with a stable streaming algorithm; the 2x2 solve is a handful of column
    expressions on the one aggregated row. A singular system (no unique fit) gives nulls.
    """
    r, w, m = F.col("reading_score"), F.col("writing_score"), F.col("math_score")
    rows = students.where(r.isNotNull() & w.isNotNull() & m.isNotNull())
    moments = rows.agg(
        F.count("*").alias("n"),
        F.avg(r).alias("mr"),
        F.avg(w).alias("mw"),
        F.avg(m).alias("mm"),
        F.var_samp(r).alias("vr"),
        F.var_samp(w).alias("vw"),
        F.var_samp(m).alias("vm"),
        F.covar_samp(r, w).alias("crw"),
        F.covar_samp(r, m).alias("crm"),
        F.covar_samp(w, m).alias("cwm"),
    )
    det = F.col("vr") * F.col("vw") - F.col("crw") * F.col("crw")
    solvable = det != 0
    b_r = F.when(solvable, (F.col("crm") * F.col("vw") - F.col("cwm") * F.col("crw")) / det)
    b_w = F.when(solvable, (F.col("cwm") * F.col("vr") - F.col("crm") * F.col("crw")) / det)
    fit = moments.select("*", b_r.alias("coef_reading"), b_w.alias("coef_writing"))
    intercept = F.col("mm") - F.col("coef_reading") * F.col("mr") - F.col("coef_writing") * F.col("mw")
    explained = F.col("coef_reading") * F.col("crm") + F.col("coef_writing") * F.col("cwm")
    r2 = F.when(F.col("vm") > 0, explained / F.col("vm"))
    return fit.select(
        "n", intercept.alias("intercept"), "coef_reading", "coef_writing", r2.alias("r2")
    )


def distinct_students_exact(students: DataFrame) -> DataFrame:
    """Exact number of distinct students per school and exam date."""
    return students.groupBy("school_code", "exam_date").agg(
        F.countDistinct("student_id").alias("n_students")
    )


DISTINCT_STUDENTS_EXACT_SQL = """
SELECT school_code, exam_date, CAST(count(DISTINCT student_id) AS BIGINT) AS n_students
FROM student_scores GROUP BY school_code, exam_date
"""

#: Sketches have 2 ** SKETCH_SIZE slots at most. Small schools are counted exactly, large ones to about 2%.
SKETCH_SIZE = 12


def distinct_students_approx(students: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct students per school from a bounded sketch per school and task."""
    sketch = F.hll_sketch_agg("student_id", sketch_size)
    return students.groupBy("school_code").agg(F.hll_sketch_estimate(sketch).alias("approx_students"))


QUANTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))


def score_quantiles_approx(students: DataFrame) -> DataFrame:
    """Quartiles and median of math score per education level, each the score at the nearest rank.

    Scores take few values, so rows are first counted per level and score; running totals of these
    counts then give every rank in one scan, whatever a level's size.
    """
    counts = students.where("math_score IS NOT NULL").groupBy(LEVEL, "math_score").count()
    upto = Window.partitionBy(LEVEL).orderBy("math_score")
    ranked = counts.withColumns(
        {"_upto": F.sum("count").over(upto), "n_math": F.sum("count").over(Window.partitionBy(LEVEL))}
    )

    def at_rank(p: float) -> Column:
        rank = F.greatest(F.floor(F.col("n_math") * p + 0.5), F.lit(1))
        return F.min(F.when(F.col("_upto") >= rank, F.col("math_score")))

    return ranked.groupBy(LEVEL, "n_math").agg(*[at_rank(p).alias(name) for name, p in QUANTILES])


MATH_SCORE_LINEAR_FIT_SQL = """
WITH moments AS (
  SELECT count(*) AS n, avg(reading_score) AS mr, avg(writing_score) AS mw, avg(math_score) AS mm,
         var_samp(reading_score) AS vr, var_samp(writing_score) AS vw, var_samp(math_score) AS vm,
         covar_samp(reading_score, writing_score) AS crw,
         covar_samp(reading_score, math_score) AS crm,
         covar_samp(writing_score, math_score) AS cwm
  FROM student_scores
  WHERE reading_score IS NOT NULL AND writing_score IS NOT NULL AND math_score IS NOT NULL
), coefs AS (
  SELECT *, (crm * vw - cwm * crw) / (vr * vw - crw * crw) AS br,
            (cwm * vr - crm * crw) / (vr * vw - crw * crw) AS bw
  FROM moments
)
SELECT CAST(n AS BIGINT) AS n, mm - br * mr - bw * mw AS intercept, br AS coef_reading,
       bw AS coef_writing, (br * crm + bw * cwm) / vm AS r2
FROM coefs
"""
