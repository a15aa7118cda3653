"""Joins of a fact table to a lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(fact: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of a fact table to a lookup on one shared column, the key first.

    Null keys and keys without a match are dropped, as in any inner join; a key present twice in
    the lookup gives two rows. Spark broadcasts the lookup if its bytes are within
    ``spark.sql.autoBroadcastJoinThreshold``; else both sides are shuffled and skewed keys split.
    """
    return fact.join(lookup, on=key, how="inner")
