"""Predicted math scores against a least-squares fit of the same rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from scorewell.plans.jobs import math_score_prediction
from scorewell.plans.prediction import BACKGROUND, predict_math_scores

SINCE = dt.date(2025, 1, 1)
SCORES = ["math_score", "reading_score", "writing_score"]


def test_error_is_close_to_that_of_a_least_squares_fit(spark, sf001):
    students = spark.read.parquet(f"{sf001}/student_scores.parquet").distinct()
    predicted = math_score_prediction(spark, sf001)
    later = students.where(students["exam_date"] >= SINCE)
    assert predicted.count() == later.count() == predicted.select("student_id", "loaded_at").distinct().count()
    assert predicted.where("predicted_math IS NULL OR predicted_math NOT BETWEEN 0 AND 100").isEmpty()

    rows = students.join(predicted, ["student_id", "loaded_at"], "left").toPandas()
    rows = rows[rows[SCORES].apply(lambda score: score.between(0, 100)).all(axis=1)]
    codes = pd.get_dummies(rows[BACKGROUND].fillna("null")).to_numpy(float)
    inputs = np.column_stack([rows[SCORES[1:]].to_numpy(float), codes])
    old = (rows["exam_date"] < SINCE).to_numpy()
    fit = np.linalg.lstsq(inputs[old], rows["math_score"].to_numpy(float)[old], rcond=None)[0]
    actual = rows["math_score"].to_numpy(float)[~old]
    yardstick = np.sqrt(np.mean((np.clip(inputs[~old] @ fit, 0, 100) - actual) ** 2))
    error = np.sqrt(np.mean((rows["predicted_math"].to_numpy(float)[~old] - actual) ** 2))
    assert error <= 1.02 * yardstick


@pytest.mark.parametrize("first_exam", [dt.date(2024, 5, 1), dt.date(2025, 5, 1)])
def test_missing_and_unknown_values_get_a_prediction(spark, first_exam):
    # Invented results; the later ones lack scores and have categories that no earlier one has.
    day = dt.datetime(2025, 6, 1)
    rows = [(i, day, first_exam, "female", "x", "standard", "none", 50 + i, 50 + i, 50 + i) for i in range(9)]
    rows += [
        (90, day, SINCE, None, None, None, None, None, None, None),
        (91, day, SINCE, "new", "new", "new", "new", 3, 999, 70),
        (91, day, SINCE, "new", "new", "new", "new", 3, 999, 70),
    ]
    background = ", ".join(f"{name} string" for name in BACKGROUND)
    scores = ", ".join(f"{name} int" for name in SCORES)
    schema = f"student_id long, loaded_at timestamp, exam_date date, {background}, {scores}"
    found = predict_math_scores(spark.createDataFrame(rows, schema), SINCE).where("student_id >= 90").collect()
    assert sorted(r.student_id for r in found) == [90, 91]
    assert all(0 <= r.predicted_math <= 100 for r in found)
