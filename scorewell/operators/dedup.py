"""Keeping the latest version of each key, and upserting batches by key."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """For each key, the row with the greatest ``order_col``.

    Rows that tie on the key and ``order_col`` must be copies of each other (any one is kept). Spark
    plans the ``row_number() = 1`` filter with a partial per-key limit before the shuffle, so repeats
    are thinned out map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (
        df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
    )


def merge_latest(current: DataFrame, batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Upsert ``batch`` into ``current`` by ``keys``; per key the greatest ``order_col`` wins.

    ``current`` holds each key once. Its rows meet the batch's latest rows in one full outer join, which
    reads either side once, and the later row of each key stays. Applying the same batch twice gives
    the same table, because equal ``order_col`` values mean equal rows. Null keys match each other, and a null
    ``order_col`` comes before any other.
    """
    latest = latest_per_key(batch, keys, order_col)
    old = current.select(F.struct(*current.columns).alias("_old"))
    new = latest.select(F.struct(*current.columns).alias("_new"))
    same_key = reduce(and_, (F.col(f"_old.{k}").eqNullSafe(F.col(f"_new.{k}")) for k in keys))
    was, now = F.col(f"_old.{order_col}"), F.col(f"_new.{order_col}")
    is_later = F.col("_old").isNull() | (now > was) | (was.isNull() & now.isNotNull())
    merged = old.join(new, same_key, "full_outer")
    return merged.select(F.when(is_later, F.col("_new")).otherwise(F.col("_old")).alias("_row")).select("_row.*")
