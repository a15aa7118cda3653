"""CSV files, SQL scans and literal tables."""

import os

from pyspark.sql import types as T

from scorewell.sources.files import csv_scan, inline_table, sql_scan


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_types_are_inferred_and_names_cleaned(spark, scratch_dir):
    _write(scratch_dir, "a.csv", 'math score,big,label\n"81",3000000000,a\n,1,b\n')
    df = csv_scan(spark, scratch_dir)
    assert df.columns == ["math_score", "big", "label"]
    assert dict(df.dtypes) == {"math_score": "int", "big": "bigint", "label": "string"}
    assert sorted(df.collect(), key=lambda r: r.label)[1].math_score is None


def test_doubled_quotes_need_the_escape_option(spark, scratch_dir):
    _write(scratch_dir, "q.csv", 'txt\n"y ""q"" z"\n')
    assert csv_scan(spark, scratch_dir, escape='"').first().txt == 'y "q" z'
    assert csv_scan(spark, scratch_dir).first().txt != 'y "q" z'


def test_explicit_schema_skips_inference(spark, scratch_dir):
    _write(scratch_dir, "s.csv", "a b\n1\n")
    df = csv_scan(spark, scratch_dir, schema="`a b` long")
    assert df.dtypes == [("a_b", "bigint")]


def test_inline_table_keeps_text_and_uses_long_integers(spark):
    rows = [("driver's licence", "Ñandú Åsen", "Öst", 17)]  # invented values
    df = inline_table(spark, rows, ["parental_level_of_education", "city", "voivodeship", "avg_salary_pln"])
    assert df.dtypes[-1] == ("avg_salary_pln", "bigint")
    assert tuple(df.first()) == rows[0]


def test_sql_scan_reads_all_columns_and_limits(spark):
    spark.createDataFrame([(i, str(i)) for i in range(30)], "a int, b string").createOrReplaceTempView(
        "scan_source"
    )
    df = sql_scan(spark, "scan_source", limit=10)
    assert df.columns == ["a", "b"] and df.count() == 10
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    assert sql_scan(spark, "scan_source").schema == schema


def test_table_preview_returns_ten_rows_of_the_table(spark, data_root):
    from scorewell.plans import jobs

    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        preview = jobs.table_preview(spark, tables)
        students = spark.read.parquet(f"{tables}/student_scores.parquet")
        assert preview.dtypes == students.dtypes
        assert preview.count() == 10
        assert preview.exceptAll(students).count() == 0


def test_recursive_reads_nested_folders_without_partition_columns(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "part=1"))
    _write(os.path.join(scratch_dir, "part=1"), "a.csv", "math score\n5\n")
    assert csv_scan(spark, scratch_dir).columns == ["math_score", "part"]
    assert csv_scan(spark, scratch_dir, recursive=True).columns == ["math_score"]
