"""Jobs over raw uploaded score files, held as one row per line (``score_uploads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.operators.validation import (
    SCORE_FILE_COLUMNS,
    check_lines,
    failure_reason,
    split_fields,
    typed_scores,
)
from scorewell.sources.catalog import TableStore
from scorewell.sources.files import csv_scan
from scorewell.storage import fresh_folder

FILE_ATTRIBUTES = ["file_id", "file_name", "school_code", "uploaded_at"]


def upload_failures(uploads: DataFrame) -> DataFrame:
    """Every failing data line with the first failing reason: ``file_id, line_no, reason, line``."""
    checked = check_lines(uploads)
    return checked.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason", "line")


UPLOAD_VALIDATION_SQL = """
WITH data AS (
  SELECT file_id, line_no, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',') AS raw
  FROM score_uploads WHERE line_no > 1 AND line <> ''
), unq AS (
  SELECT file_id, line_no, line,
         list_transform(raw, lambda f: CASE WHEN length(f) >= 2 AND prefix(f, '"') AND suffix(f, '"')
                                       THEN f[2:length(f) - 1] ELSE f END) AS fields
  FROM data
), judged AS (
  SELECT file_id, line_no, line,
    CASE
      WHEN len(fields) <> 8 THEN 'field_count'
      WHEN NOT (fields[1] IN ('female', 'male')
            AND fields[3] IN ('master''s degree', 'bachelor''s degree', 'associate''s degree',
                              'some college', 'high school', 'some high school')
            AND fields[4] IN ('standard', 'free/reduced')
            AND fields[5] IN ('none', 'completed')) THEN 'category'
      WHEN NOT (coalesce(regexp_full_match(fields[6], '[0-9]+') AND TRY_CAST(fields[6] AS DECIMAL(38, 0)) <= 100, false)
            AND coalesce(regexp_full_match(fields[7], '[0-9]+') AND TRY_CAST(fields[7] AS DECIMAL(38, 0)) <= 100, false)
            AND coalesce(regexp_full_match(fields[8], '[0-9]+') AND TRY_CAST(fields[8] AS DECIMAL(38, 0)) <= 100, false))
        THEN 'score'
    END AS reason
  FROM unq
)
SELECT file_id, line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""


def validate_uploads(
    store: TableStore,
    uploads: DataFrame,
    *,
    scores_table: str = "uploaded_scores",
    quarantine_table: str = "upload_quarantine",
    allow_schema_change: bool = False,
) -> tuple[int, int]:
    """Load passing lines into the score table and failing lines, with reasons, into quarantine.

    Validation is map-only; each table write re-reads the uploads rather than caching the whole
    history in memory. Returns the stored row counts (loaded, quarantined).
    """
    checked = check_lines(uploads)
    loaded = store.replace(
        scores_table, typed_scores(checked), allow_schema_change=allow_schema_change
    )
    failures = checked.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", "line"
    )
    quarantined = store.replace(
        quarantine_table, failures, allow_schema_change=allow_schema_change
    )
    return loaded, quarantined


def csv_to_table(
    store: TableStore,
    path: str,
    table: str,
    *,
    schema=None,
    escape: str | None = None,
    recursive: bool = False,
) -> int:
    """Load CSV files (header row, types inferred unless ``schema`` is given) into a stored table.

    Column names are cleaned (spaces become underscores) and the table is replaced through a new
    version, so the load can be re-run in the same or a new session. Returns the stored row count.
    """
    df = csv_scan(store.spark, path, schema=schema, escape=escape, recursive=recursive)
    return store.replace(table, df, allow_schema_change=True)


def upload_file_summary(uploads: DataFrame) -> DataFrame:
    """Per upload: data, blank, valid and invalid line counts (header excluded), in one aggregation."""
    body = F.col("line_no") > 1
    blank = body & (F.col("line") == "")
    data = body & (F.col("line") != "")
    with_fields = split_fields(uploads)
    invalid = data & failure_reason(F.col("fields")).isNotNull()
    summary = with_fields.groupBy(*FILE_ATTRIBUTES).agg(
        F.count_if(data).alias("data_lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(invalid).alias("invalid_lines"),
    )
    return summary.select(
        *FILE_ATTRIBUTES,
        "data_lines",
        "blank_lines",
        (F.col("data_lines") - F.col("invalid_lines")).alias("valid_lines"),
        "invalid_lines",
    )


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose lines repeat an earlier upload exactly, with the earliest such upload.

    Each upload is reduced to a content fingerprint: its line count and two independent 64-bit
    XOR-folds of hashes of ``(line_no, line)``. XOR is order-free and line numbers are unique within
    an upload, so the fold is computed with partial aggregation however large an upload is. Uploads
    with equal fingerprints are candidates; each candidate is then compared line by line with its
    original (a join on ``(original_file_id, line_no)``), so no upload is listed by its hashes alone. A copy
    could be missed only if an earlier, different upload had the same 128 bits of hashes.
    """
    lines = uploads.select("file_id", "line_no", "line", "uploaded_at")
    # One row per upload, used twice: stored so that the text is read and hashed once.
    path = fresh_folder(uploads.sparkSession, "upload_hashes")
    lines.groupBy("file_id").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.count("*").alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("content"), "line", "line_no")).alias("h2"),
    ).write.parquet(path)
    per_file = uploads.sparkSession.read.parquet(path)
    content = ["n_lines", "h1", "h2"]
    earliest = per_file.groupBy(*content).agg(
        F.min(F.struct("uploaded_at", "file_id")).getField("file_id").alias("original_file_id")
    )
    candidates = (
        per_file.join(earliest, on=content)
        .where(F.col("file_id") != F.col("original_file_id"))
        .select("file_id", "original_file_id")
    )
    copy_lines = lines.join(candidates, on="file_id").select(
        "file_id", "original_file_id", "line_no", "line"
    )
    original_lines = lines.join(
        candidates.select(F.col("original_file_id").alias("file_id")).distinct(), on="file_id"
    ).select(F.col("file_id").alias("original_file_id"), "line_no", F.col("line").alias("original_line"))
    mismatched = (
        copy_lines.join(original_lines, on=["original_file_id", "line_no"], how="left")
        .where(
            F.col("original_line").isNull() | (F.col("line") != F.col("original_line"))
        )
        .select("file_id")
    )
    return candidates.join(mismatched, on="file_id", how="left_anti")


DUPLICATE_UPLOADS_SQL = """
WITH content AS (
  SELECT file_id, any_value(uploaded_at) AS uploaded_at,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM score_uploads GROUP BY file_id
), ranked AS (
  SELECT file_id, first_value(file_id) OVER (PARTITION BY body ORDER BY uploaded_at, file_id) AS original_file_id
  FROM content
)
SELECT file_id, original_file_id FROM ranked WHERE file_id <> original_file_id
"""

UPLOAD_FILE_SUMMARY_SQL = """
WITH judged AS ({validation}),
failures AS (SELECT file_id, count(*) AS n FROM judged GROUP BY file_id)
SELECT u.file_id, u.file_name, u.school_code, u.uploaded_at,
       CAST(count(*) FILTER (WHERE u.line_no > 1 AND u.line <> '') AS BIGINT) AS data_lines,
       CAST(count(*) FILTER (WHERE u.line_no > 1 AND u.line = '') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE u.line_no > 1 AND u.line <> '') - coalesce(any_value(f.n), 0) AS BIGINT) AS valid_lines,
       CAST(coalesce(any_value(f.n), 0) AS BIGINT) AS invalid_lines
FROM score_uploads u LEFT JOIN failures f ON u.file_id = f.file_id
GROUP BY u.file_id, u.file_name, u.school_code, u.uploaded_at
""".format(validation=UPLOAD_VALIDATION_SQL)


def upload_load_reconciliation(uploads: DataFrame, students: DataFrame) -> DataFrame:
    """Per upload, its valid lines and how many of them reached the stored student table.

    A line has reached the table if a stored row has its ``student_id``, categories and scores. Stored
    rows are made distinct first, so a line counts once however many loads hold it.
    """
    names = [name for name in SCORE_FILE_COLUMNS if name != "race/ethnicity"]
    is_data = F.coalesce((F.col("line_no") > 1) & (F.col("line") != ""), F.lit(False))
    lines = split_fields(uploads).withColumn("valid", is_data & failure_reason(F.col("fields")).isNull())
    values = []
    for name in names:
        field = F.when(F.col("valid"), F.get("fields", F.lit(SCORE_FILE_COLUMNS.index(name))))
        values.append((field.try_cast("int") if name.endswith("_score") else field).alias(name))
    stored = students.select("student_id", *names).distinct().withColumn("loaded", F.lit(True))
    return (
        lines.select("file_id", "student_id", "valid", *values)
        .join(stored, ["student_id", *names], "left")
        .groupBy("file_id")
        .agg(F.count_if("valid").alias("valid_lines"), F.count_if("loaded").alias("loaded_lines"))
    )
