"""Predicting math scores of new exams from the students' other scores and background."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BACKGROUND = ["gender", "parental_level_of_education", "lunch", "test_preparation_course"]
#: What stands for a score where neither it nor the student's other score is known.
UNKNOWN_SCORE = 66.0


def _possible(score: str) -> Column:
    return F.when(F.col(score).between(0, 100), F.col(score).cast("double"))


def _inputs(students: DataFrame) -> DataFrame:
    """One row per loaded result with the model's inputs; none of them is null.

    A missing or impossible score is replaced by the student's other one, which it follows closely, and a
    flag lets the model correct for that. A missing category is a category of its own.
    """
    reading, writing = _possible("reading_score"), _possible("writing_score")
    return students.dropDuplicates(["student_id", "loaded_at"]).select(
        "student_id",
        "loaded_at",
        "exam_date",
        _possible("math_score").alias("math"),
        F.coalesce(reading, writing, F.lit(UNKNOWN_SCORE)).alias("reading"),
        F.coalesce(writing, reading, F.lit(UNKNOWN_SCORE)).alias("writing"),
        reading.isNull().cast("double").alias("no_reading"),
        writing.isNull().cast("double").alias("no_writing"),
        *(F.coalesce(name, F.lit("missing")).alias(name) for name in BACKGROUND),
    )


def predict_math_scores(students: DataFrame, since: _dt.date) -> DataFrame:
    """Predicted math scores (0 to 100) of all results of exams from ``since`` on.

    A linear model learns from earlier exams with a possible math score. Categories that it never met
    count as none of the known ones. Without any earlier exam the mean of the other scores is predicted.
    """
    rows = _inputs(students)
    earlier = rows.where((F.col("exam_date") < F.lit(since)) & F.col("math").isNotNull())
    later = rows.where(F.col("exam_date") >= F.lit(since)).drop("math")
    if earlier.isEmpty():
        predicted = later.withColumn("prediction", (F.col("reading") + F.col("writing")) / 2)
    else:
        numbers, codes = [f"{name}_number" for name in BACKGROUND], [f"{name}_code" for name in BACKGROUND]
        scores = ["reading", "writing", "no_reading", "no_writing"]
        steps = [
            StringIndexer(inputCols=BACKGROUND, outputCols=numbers, handleInvalid="keep"),
            OneHotEncoder(inputCols=numbers, outputCols=codes),
            VectorAssembler(inputCols=[*scores, *codes], outputCol="features"),
            LinearRegression(labelCol="math"),
        ]
        predicted = Pipeline(stages=steps).fit(earlier).transform(later)
    cut = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col("prediction")))
    return predicted.select("student_id", "loaded_at", cut.alias("predicted_math"))
