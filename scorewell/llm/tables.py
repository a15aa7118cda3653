"""Intermediate tables shared by the tasks of a job."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewell.storage import fresh_folder


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def from_driver(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    """A small table that the driver holds. It goes out as Arrow data, so executors start no Python for it."""
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    What follows no longer depends on the executors that computed it, and using it several times
    does not compute it again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_places(stored: DataFrame, name: str = "place") -> DataFrame:
    """Number the rows of a table read from Parquet files from 0, in the order in which they were written.

    Spark reads files in any order, but their names and the rows in them keep the order of the table
    that was written. A table with a row per file tells where each starts.
    """
    located = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    part = F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    starts = written(located.groupBy("_file").count().select("_file", start), "starts")
    placed = located.join(starts, "_file").withColumn(name, F.col("_start") + F.col("_row"))
    return placed.drop("_file", "_row", "_start")
