"""Deduplication, current versions and upserts of the student table."""

import datetime as _dt

from scorewell.operators.dedup import merge_latest
from scorewell.plans.students import (
    split_at,
    student_current,
    student_exact_dedup,
    student_history,
    students_cleaned,
    upsert_students,
)
from scorewell.sources.catalog import TableStore

SCHEMA = "student_id long, math_score int, loaded_at timestamp"


def _t(day):
    return _dt.datetime(2025, 1, day, tzinfo=_dt.timezone.utc)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_rules(spark, scratch_dir):
    # Invented students: 1 is corrected later, 2 gets an older (stale) row, 3 is new.
    store = TableStore(spark, root=scratch_dir, database="up_a")
    store.replace("s", spark.createDataFrame([(1, 50, _t(2)), (2, 60, _t(5))], SCHEMA))
    batch = spark.createDataFrame(
        [(1, 55, _t(3)), (1, 56, _t(4)), (2, 10, _t(1)), (3, 70, _t(6)), (3, 70, _t(6))], SCHEMA
    )
    upsert_students(store, "s", batch)
    expected = [(1, 56, _t(4).replace(tzinfo=None)), (2, 60, _t(5).replace(tzinfo=None)), (3, 70, _t(6).replace(tzinfo=None))]
    assert _sorted(store.read("s")) == expected
    upsert_students(store, "s", batch)
    assert _sorted(store.read("s")) == expected


def test_split_then_upsert_equals_current_rows(spark, sf001, scratch_dir):
    students = spark.read.parquet(f"{sf001}/student_scores.parquet")
    before, batch = split_at(students, _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc))
    store = TableStore(spark, root=scratch_dir, database="up_b")
    store.replace("s", student_current(before))
    rows = upsert_students(store, "s", batch)
    assert rows == students.select("student_id").distinct().count()
    assert store.read("s").exceptAll(student_current(students)).count() == 0


def test_exact_dedup_keeps_every_version(spark):
    rows = [(1, 50, _t(1)), (1, 50, _t(1)), (1, 55, _t(2))]
    df = spark.createDataFrame(rows, SCHEMA)
    assert student_exact_dedup(df).count() == 2
    assert [r.math_score for r in student_current(df).collect()] == [55]


def test_upsert_reads_each_side_once(spark, scratch_dir):
    for name in ("old", "new"):
        spark.createDataFrame([(1, 50, _t(1))], SCHEMA).write.parquet(f"{scratch_dir}/{name}")
    old, new = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("old", "new"))
    merged = merge_latest(old, new, ["student_id"], "loaded_at")
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
    assert merged.schema == old.schema


def test_history_starts_a_version_only_where_something_changes(spark):
    # Invented student: loaded twice unchanged, corrected on day 3, the score withdrawn on day 4.
    rows = [(1, 50, _t(1)), (1, 50, _t(2)), (1, 50, _t(2)), (1, 55, _t(3)), (1, None, _t(4)), (1, None, _t(5))]
    found = student_history(spark.createDataFrame(rows, SCHEMA)).orderBy("valid_from").collect()
    assert [(r.math_score, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        (50, 1, 3),
        (55, 3, 4),
        (None, 4, None),
    ]


def test_cleaning_unifies_spellings_and_removes_impossible_scores(spark):
    schema = (
        "student_id long, gender string, parental_level_of_education string, lunch string, "
        "test_preparation_course string, math_score int, reading_score int, writing_score int, loaded_at timestamp"
    )
    # Invented rows with deliberately odd spellings.
    rows = [
        (1, " Female\u00a0", "Master\u2019s Degree", "STANDARD", "None\n", 101, -1, 100, _t(1)),
        (2, "unknown", "Doctoral degree", None, "", 0, None, 50, _t(1)),
    ]
    cleaned = students_cleaned(spark.createDataFrame(rows, schema))
    assert [tuple(r)[1:8] for r in cleaned.orderBy("student_id").collect()] == [
        ("female", "master's degree", "standard", "none", None, None, 100),
        (None, "doctoral degree", None, None, 0, None, 50),
    ]
