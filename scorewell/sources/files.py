"""Reading the inputs of the jobs: Parquet tables, uploaded CSV files, SQL and literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorewell.operators.shaping import clean_column_names


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str,
    *,
    schema: T.StructType | str | None = None,
    escape: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read CSV files with a header row, inferring types unless a schema is given.

    Column names are cleaned (spaces become underscores). Inference costs one extra pass over the
    files, so production loads should pass the schema. Spark leaves doubled quotes (``"y ""q"" z"``)
    unparsed by default; pass ``escape='"'`` for files that use them. With ``recursive`` every file
    below ``path`` is read and folder names are not turned into partition columns.
    """
    reader = spark.read.option("header", True)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if escape is not None:
        reader = reader.option("escape", escape)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return clean_column_names(reader.csv(path))


def sql_scan(spark: SparkSession, table: str, limit: int | None = None) -> DataFrame:
    """All columns of a stored table through SQL, optionally only ``limit`` rows of it."""
    text = "SELECT * FROM IDENTIFIER(:table)"
    if limit is not None:
        text += f" LIMIT {int(limit)}"
    return spark.sql(text, args={"table": table})


def inline_table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    columns: Sequence[str] | T.StructType,
) -> DataFrame:
    """A small table from literal rows written in a job, such as a lookup.

    Give a ``StructType`` to fix the types; with only names, Python ``int`` becomes a 64-bit
    integer and ``str`` a string.
    """
    return spark.createDataFrame(list(rows), columns)
