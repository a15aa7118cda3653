"""Upload validation, per-file summaries and duplicate uploads, checked by brute force."""

import datetime as _dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scorewell.operators.validation import (
    EDUCATION_LEVELS,
    GENDERS,
    LUNCH_TYPES,
    PREPARATION_COURSES,
    check_lines,
    typed_scores,
)
from scorewell.plans.uploads import (
    duplicate_uploads,
    upload_failures,
    upload_file_summary,
    validate_uploads,
    upload_load_reconciliation,
)
from scorewell.sources.catalog import TableStore

UPLOAD_SCHEMA = "file_id long, line_no int, line string, file_name string, school_code string, uploaded_at timestamp"
T0 = _dt.datetime(2024, 5, 1, 8, 0, tzinfo=_dt.timezone.utc)


def reason_of(line: str):
    """The validation rules written out in plain Python."""
    if line.endswith("\r"):
        line = line[:-1]
    fields = []
    for f in line.split(","):
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1]
        fields.append(f)
    if len(fields) != 8:
        return "field_count"
    if not (
        fields[0] in GENDERS
        and fields[2] in EDUCATION_LEVELS
        and fields[3] in LUNCH_TYPES
        and fields[4] in PREPARATION_COURSES
    ):
        return "category"
    for s in fields[5:]:
        if not (s.isascii() and s.isdigit() and int(s) <= 100):
            return "score"
    return None


def _uploads(spark, lines_by_file):
    rows = []
    for file_id, (when, lines) in lines_by_file.items():
        for i, line in enumerate(lines, start=1):
            rows.append((file_id, i, line, f"f{file_id}.csv", "ZS-0000001", when))
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


HEADER = "gender,race/ethnicity,parental level of education,lunch,test preparation course,math score,reading score,writing score"


def test_edge_lines(spark):
    # Invented upload lines covering each rule.
    lines = [
        HEADER,
        'female,group A,high school,standard,none,"81",0,100\r',
        "male,group B,master's degree,free/reduced,completed,100,100,100",
        "",
        "male,group B,master's degree,free/reduced,completed,100,100",
        "Female,group B,master's degree,free/reduced,completed,1,2,3",
        "male,group B,bachelor’s degree,standard,none,1,2,3",
        "male,group B,some college,standard,none,abs,2,3",
        "male,group B,some college,standard,none,12.5,2,3",
        "male,group B,some college,standard,none,,2,3",
        "male,group B,some college,standard,none,101,2,3",
        "male,group B,some college,standard,none,-1,2,3",
        "male,group B,some college,standard,None,1,2,3",
        "male,group B,some college,standard,none,1,2,3\r\r",
        "x" * 3000,
    ]
    df = _uploads(spark, {1: (T0, lines)})
    got = {r.line_no: r.reason for r in upload_failures(df).collect()}
    want = {i: reason_of(l) for i, l in enumerate(lines, start=1) if i > 1 and l != "" and reason_of(l)}
    assert got == want
    assert got[5] == "field_count" and got[6] == "category" and got[8] == "score"
    typed = typed_scores(check_lines(df)).orderBy("line_no").collect()
    assert [r.line_no for r in typed] == [2, 3]
    assert typed[0].math_score == 81 and typed[0].writing_score == 100


def test_validation_matches_python_rules_on_real_uploads(spark, sf001):
    uploads = spark.read.parquet(f"{sf001}/score_uploads.parquet")
    lines = uploads.select("file_id", "line_no", "line").collect()
    want = {
        (r.file_id, r.line_no): reason_of(r.line)
        for r in lines
        if r.line_no > 1 and r.line != "" and reason_of(r.line)
    }
    got = {(r.file_id, r.line_no): r.reason for r in upload_failures(uploads).collect()}
    assert got == want


def test_file_summary_counts(spark, sf001):
    uploads = spark.read.parquet(f"{sf001}/score_uploads.parquet")
    lines = uploads.select("file_id", "line_no", "line").collect()
    expected = defaultdict(Counter)
    for r in lines:
        c = expected[r.file_id]
        if r.line_no > 1:
            if r.line == "":
                c["blank"] += 1
            else:
                c["data"] += 1
                c["invalid"] += reason_of(r.line) is not None
    summary = {r.file_id: r for r in upload_file_summary(uploads).collect()}
    assert set(summary) == set(expected)
    for file_id, c in expected.items():
        s = summary[file_id]
        assert (s.data_lines, s.blank_lines, s.invalid_lines) == (c["data"], c["blank"], c["invalid"])
        assert s.valid_lines == c["data"] - c["invalid"]


def test_duplicate_uploads_by_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        uploads = spark.read.parquet(f"{data_root}/{folder}/score_uploads.parquet")
        files = defaultdict(dict)
        when = {}
        for r in uploads.select("file_id", "line_no", "line", "uploaded_at").collect():
            files[r.file_id][r.line_no] = r.line
            when[r.file_id] = r.uploaded_at
        by_content = defaultdict(list)
        for file_id, content in files.items():
            by_content[tuple(sorted(content.items()))].append(file_id)
        want = {}
        for ids in by_content.values():
            first = min(ids, key=lambda f: (when[f], f))
            want.update({f: first for f in ids if f != first})
        got = {r.file_id: r.original_file_id for r in duplicate_uploads(uploads).collect()}
        assert got == want


def test_near_copies_are_not_duplicates(spark):
    # Invented uploads: 2 repeats 1 exactly; 3 differs in one line; 4 has one extra line.
    base = [HEADER, "male,group B,some college,standard,none,1,2,3"]
    df = _uploads(
        spark,
        {
            1: (T0, base),
            2: (T0 + _dt.timedelta(days=1), base),
            3: (T0 + _dt.timedelta(days=2), [HEADER, "male,group B,some college,standard,none,1,2,4"]),
            4: (T0 + _dt.timedelta(days=3), base + [""]),
        },
    )
    assert [tuple(r) for r in duplicate_uploads(df).collect()] == [(2, 1)]


def test_validate_uploads_writes_both_tables(spark, sf001, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="uploads_t")
    uploads = spark.read.parquet(f"{sf001}/score_uploads.parquet")
    loaded, quarantined = validate_uploads(store, uploads)
    data = uploads.where((F.col("line_no") > 1) & (F.col("line") != "")).count()
    assert loaded + quarantined == data
    scores = store.read("uploaded_scores")
    assert dict(scores.dtypes)["math_score"] == "int"
    assert scores.where(~F.col("math_score").between(0, 100)).count() == 0


def test_reconciliation_counts_each_valid_line_once(spark):
    # Invented upload lines and stored rows; the stored row of student 1 was loaded twice.
    good = "male,group A,high school,standard,none,"
    lines = [
        (1, 1, None, "header"), (1, 2, 1, good + '50,"60",070'), (1, 3, 1, good + "50,60,70\r"), (1, 4, 1, good + "51,60,70"),
        (1, 5, None, good + "50,60,70"), (1, 6, 1, good + "50,60,"), (1, 7, 1, ""), (2, 1, None, "header"),
    ]
    numbered = spark.createDataFrame(lines, "file_id long, line_no int, student_id long, line string")
    stored = spark.createDataFrame(
        [(1, "male", "high school", "standard", "none", 50, 60, 70, day) for day in (1, 2)],
        "student_id long, gender string, parental_level_of_education string, lunch string, "
        "test_preparation_course string, math_score int, reading_score int, writing_score int, day int",
    )
    found = upload_load_reconciliation(numbered, stored)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 4, 2), (2, 0, 0)]
