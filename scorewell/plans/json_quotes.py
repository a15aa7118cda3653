"""Importing quote answers that providers deliver as JSON documents with parallel lists."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.operators.shaping import drop_empty_rows
from scorewell.sources.catalog import TableStore
from scorewell.sources.feeds import MARKET_MEASURES

#: Every list has an entry for each date.
DOCUMENT_SCHEMA = (
    "symbol string, dates array<date>, Open array<double>, High array<double>, Low array<double>, "
    "Close array<double>, Adj_Close array<double>, Volume array<bigint>"
)


def read_json_quotes(spark: SparkSession, path: str) -> DataFrame:
    """One row per symbol and date with at least one measure, from JSON documents, one per line.

    A missing list counts as one of nulls. Documents with lists of other lengths than their dates, and lines
    that are no such document, stop the import: which value belongs to which day is then unknown.
    """
    documents = spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(path)
    as_long = (F.col(name).isNull() | (F.size(name) == F.size("dates")) for name in MARKET_MEASURES)
    told = F.concat(F.lit("lists of different lengths for "), F.coalesce("symbol", F.lit("a missing symbol")))
    lists = (F.coalesce(F.col(name), F.array()).alias(name) for name in MARKET_MEASURES)
    days = F.when(reduce(and_, as_long), F.arrays_zip("dates", *lists)).otherwise(F.raise_error(told))
    bars = documents.where("dates IS NOT NULL").select("symbol", F.inline(days))
    return drop_empty_rows(bars, MARKET_MEASURES).select(
        F.date_format("dates", "yyyy-MM-dd").alias("Date"), *MARKET_MEASURES, F.col("symbol").alias("Ticker")
    )


def import_json_quotes(store: TableStore, path: str, table: str = "imported_market_data") -> DataFrame:
    """Replace the stored market table with the bars of all documents at ``path``."""
    store.replace(table, read_json_quotes(store.spark, path), allow_schema_change=True)
    return store.read(table)
