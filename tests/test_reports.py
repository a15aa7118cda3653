"""Report edge cases and the physical plans Spark chooses for them."""

import datetime as _dt
import re

import pytest

from scorewell.operators.joins import lookup_join
from scorewell.plans import jobs, reports
from scorewell.plans.reports import LEVEL

LOOKUP_SCHEMA = f"{LEVEL} string, city string, voivodeship string, avg_salary_pln long"
STUDENT_SCHEMA = f"{LEVEL} string, gender string, test_preparation_course string, math_score int, reading_score int"


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_parquet_scan(spark, sf001):
    cohort = _plan(jobs.degree_cohort(spark, sf001))
    assert "PushedFilters: [In(parental_level_of_education" in cohort
    performers = _plan(jobs.high_performers(spark, sf001))
    assert "GreaterThan(math_score,80)" in performers and "EqualTo(gender,female)" in performers


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(jobs.category_counts(spark, sf001))
    assert "ReadSchema: struct<parental_level_of_education:string>" in plan


def test_the_lookup_is_broadcast_and_no_python_runs(spark, sf001):
    for job in (jobs.enriched_scores, jobs.regional_report, jobs.salary_vs_scores, jobs.gender_gap_by_region):
        plan = _plan(job(spark, sf001))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_lookup_join_edge_cases(spark):
    # Invented rows: null, unmatched and differently cased keys drop; a doubled lookup key doubles.
    students = spark.createDataFrame(
        [(None, 1), ("x", 2), ("X", 3), ("y", 4), ("z", 5)], f"{LEVEL} string, math_score int"
    )
    lookup = spark.createDataFrame(
        [("x", "c1", "v", 1), ("y", "c2", "v", 2), ("y", "c3", "v", 3)], LOOKUP_SCHEMA
    )
    joined = lookup_join(students, lookup, LEVEL)
    assert joined.columns[0] == LEVEL
    assert sorted((r[LEVEL], r.city) for r in joined.collect()) == [("x", "c1"), ("y", "c2"), ("y", "c3")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert lookup_join(students, lookup, LEVEL).count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_groups_with_only_null_scores(spark):
    df = spark.createDataFrame([("a", "f", "none", None, None), ("a", "f", "none", None, None)], STUDENT_SCHEMA)
    total = reports.score_totals(df).first()
    assert total.Total_Math is None
    lookup = spark.createDataFrame([("a", "c", "v", 10)], LOOKUP_SCHEMA)
    region = reports.regional_report(df, lookup).first()
    assert region.Avg_Math_Score is None and region.Student_Count == 0 and region.Avg_Salary_PLN == 10.0


def test_means_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", "f", "none", v, v) for v in (66, 66, 66, 67)], STUDENT_SCHEMA)
    lookup = spark.createDataFrame([("a", "c", "v", 10)], LOOKUP_SCHEMA)
    row = reports.salary_vs_scores(df, lookup).first()
    assert row.Avg_Math_Score == 66.3 and row.Avg_Reading_Score == 66.3


def test_salary_is_weighted_by_students_when_levels_share_a_city(spark):
    df = spark.createDataFrame(
        [("a", "f", "none", 50, 50)] * 3 + [("b", "f", "none", 60, 60)], STUDENT_SCHEMA
    )
    lookup = spark.createDataFrame([("a", "T", "V", 1000), ("b", "T", "V", 2000)], LOOKUP_SCHEMA)
    row = reports.regional_report(df, lookup).first()
    assert row.Avg_Salary_PLN == 1250.0 and row.Avg_Math_Score == 52.5 and row.Student_Count == 4


def test_high_performer_threshold_and_exact_matching(spark):
    rows = [
        ("x", "female", "none", 80, 0),
        ("x", "female", "none", 81, 0),
        ("x", "female", "none", None, 0),
        ("x", "Female", "none", 90, 0),
        ("x", "female", "None", 90, 0),
        ("x", "female", "none", 999, 0),
    ]
    df = spark.createDataFrame(rows, STUDENT_SCHEMA)
    assert sorted(r.math_score for r in reports.high_performers(df, "female").collect()) == [81, 999]


def test_category_order_puts_null_last_among_ties(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("a",)], f"{LEVEL} string")
    assert [tuple(r) for r in reports.category_counts(df).collect()] == [("a", 2), ("b", 1), (None, 1)]


def test_top_schools_ranks_and_threshold(spark):
    rows = [(f"S{i}", 50 + i) for i in range(12) for _ in range(30)] + [("TINY", 100)] * 29
    df = spark.createDataFrame(rows, "school_code string, math_score int")
    top = reports.top_schools_by_math(df).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert top[0].school_code == "S11" and "TINY" not in {r.school_code for r in top}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_and_unmatched_keys_add_up(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    students = spark.read.parquet(f"{tables}/student_scores.parquet")
    total = students.count()
    profile = jobs.category_values_profile(spark, tables).groupBy("column_name").sum("n_rows").collect()
    assert all(r[1] == total for r in profile) and len(profile) == 4
    unmatched = sum(r.n_rows for r in jobs.unmatched_lookup_keys(spark, tables).collect())
    assert unmatched + jobs.enriched_scores(spark, tables).count() == total


def test_late_loads_use_utc_calendar_days(spark):
    # Invented rows: loaded 30 and 31 UTC days after the exam, the second just after midnight UTC.
    rows = [
        (1, "S", _dt.date(2025, 1, 1), _dt.datetime(2025, 1, 31, 23, 0, tzinfo=_dt.timezone.utc)),
        (2, "S", _dt.date(2025, 1, 1), _dt.datetime(2025, 2, 1, 0, 30, tzinfo=_dt.timezone.utc)),
        (2, "S", _dt.date(2025, 1, 1), _dt.datetime(2025, 2, 1, 0, 30, tzinfo=_dt.timezone.utc)),
    ]
    df = spark.createDataFrame(rows, "student_id long, school_code string, exam_date date, loaded_at timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        from scorewell.plans.students import late_score_loads

        got = [(r.student_id, r.days_late) for r in late_score_loads(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(2, 31)]


def test_dashboard_tables_equal_the_standalone_reports(spark, sf001, scratch_dir):
    from scorewell.plans.dashboard import refresh_dashboard
    from scorewell.sources.catalog import TableStore

    students = spark.read.parquet(f"{sf001}/student_scores.parquet")
    lookup = spark.read.parquet(f"{sf001}/parent_regions.parquet")
    store = TableStore(spark, root=scratch_dir, database="dash")
    counts = {r.report: r.n_rows for r in refresh_dashboard(spark, store, students, lookup).collect()}
    standalone = {
        "category_counts": reports.category_counts(students),
        "score_totals": reports.score_totals(students),
        "salary_vs_scores": reports.salary_vs_scores(students, lookup),
        "regional_report": reports.regional_report(students, lookup),
    }
    for name, df in standalone.items():
        stored = store.read(name)
        assert stored.dtypes == df.dtypes
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        assert counts[name] == df.count()


def test_skewed_groups_are_spread_before_their_final_aggregation(spark, sf001):
    school = _plan(jobs.school_report(spark, sf001))
    assert re.search(r"hashpartitioning\(school_code#\d+, student_id#\d+L?, ", school)
    current = _plan(jobs.student_current(spark, sf001))
    assert "WindowGroupLimit" in current and "Partial" in current
