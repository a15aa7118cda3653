"""Column-name cleaning and reshaping of provider answers.

Wide provider answers hold one group of measures per symbol next to a date. On Spark a group is a
struct column named after its symbol (one response), or an entry of a ``map<symbol, struct>`` column
(many responses in one table). ``wide_to_long`` turns either shape into one row per symbol and date
with a single ``Expand``/``Generate`` step: no shuffle and no loop over symbols on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewell.functions import all_missing
from scorewell.storage import fresh_folder


class ColumnNameCollisionError(ValueError):
    """Two columns would get the same name (compared without case) after cleaning."""


def clean_column_names(df: DataFrame, *, strip_outer: bool = False) -> DataFrame:
    """Replace every space in each column name with ``_``; optionally strip outer whitespace after.

    Upload headers such as ``math score`` become ``math_score``. Provider columns are also stripped
    (``strip_outer=True``), which runs after the replacement, so ``" a b "`` becomes ``_a_b_`` and
    only other outer whitespace such as tabs is removed. Names that collide, ignoring case, raise
    ``ColumnNameCollisionError`` instead of producing an ambiguous table.
    """
    names = [c.replace(" ", "_") for c in df.columns]
    if strip_outer:
        names = [n.strip() for n in names]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        key = new.lower()
        if key in seen:
            raise ColumnNameCollisionError(
                f"columns {seen[key]!r} and {old!r} both become {new!r}"
            )
        seen[key] = old
    return df.toDF(*names)


def drop_empty_rows(df: DataFrame, measures: list[str]) -> DataFrame:
    """Drop rows whose listed measures are all missing (null or NaN); keep any with one value."""
    return df.na.drop(how="all", subset=measures)


def number_rows(df: DataFrame, order_col: str, name: str = "row_number") -> DataFrame:
    """Number the rows from 0 in the order of ``order_col``, without bringing them into one task.

    Rows are sorted in ranges and stored below the checkpoint folder. Only the sizes of the ranges are
    summed up in one place. Rows that tie are numbered in any order.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "numbered")
    ranges = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    # The upper bits of a place are the number of its range, the lower 33 count the rows in it.
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_range").count().select("_range", F.sum("count").over(before).alias("_start"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = stored.join(F.broadcast(starts), "_range")
    return numbered.select(*df.columns, (F.coalesce("_start", F.lit(0)) + within).alias(name))


def wide_to_long(
    wide: DataFrame,
    *,
    date_col: str = "Date",
    symbols: list[str] | None = None,
    groups_col: str | None = None,
    symbol_col: str = "Ticker",
    measures: list[str] | None = None,
) -> DataFrame:
    """One row per symbol and date from a wide answer, dropping groups whose measures are all missing.

    Two wide shapes are accepted:

    * struct columns named after symbols (``symbols`` lists the requested ones; requested symbols the
      answer lacks are skipped, and names with dots such as ``ABCDE.B`` work);
    * a ``groups_col`` of type ``map<string, struct>`` keyed by symbol.

    Output columns: ``date_col``, the measures in group order, then ``symbol_col``. NaN becomes null.
    """
    if groups_col is not None:
        long = wide.select(
            date_col, F.explode(F.col(groups_col)).alias(symbol_col, "_bar")
        )
        bar_type = wide.schema[groups_col].dataType.valueType
    else:
        present = [c for c in wide.columns if c != date_col]
        chosen = [s for s in (symbols if symbols is not None else present) if s in present]
        if not chosen:
            raise ValueError("none of the requested symbols is in the wide answer")
        bar_type = wide.schema[chosen[0]].dataType
        long = wide.unpivot(
            [date_col], [F.col(f"`{s}`").alias(s) for s in chosen], symbol_col, "_bar"
        )
    fields = measures or [f.name for f in bar_type.fields]
    measure_cols = []
    for f in bar_type.fields:
        if f.name not in fields:
            continue
        c = F.col("_bar").getField(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        measure_cols.append(c.alias(f.name))
    flat = long.select(date_col, *measure_cols, symbol_col)
    return flat.where(~all_missing(fields))
