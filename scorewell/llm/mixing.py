"""Interleaving sources so that every stretch of a corpus has the target mix.

Each source's texts are cut into blocks of equal size. With a share w of the slots, block k of a source
may not come before slot k/w and must have come by slot (k+1)/w. Serving the released block with the
earliest deadline in every slot meets all deadlines, so at any slot each source is less than one block
away from its share.

Shares are whole numbers. The schedule repeats after as many slots as they sum to, so only one period
is worked out, and the slot of any block follows from it. When a source has no blocks left, its slots
stay empty and the others keep their places.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorewell.llm.tables import from_driver

#: Size of a block in characters.
BLOCK_CHARS = 100_000
#: Slots of a period when the shares come from the sizes of the sources.
PERIOD = 1000
#: Rows of a source that are put in order together.
GROUP_ROWS = 500
#: Characters of an output partition that holds a stretch of the mix.
PART_CHARS = 16_000_000


def schedule(shares: Mapping[str, int]) -> list[tuple[str, int]]:
    """For each slot of a period, the source it serves and which of the source's blocks that is."""
    period = sum(shares.values())
    waiting = [(0, name, 0) for name, share in sorted(shares.items()) if share > 0]
    heapq.heapify(waiting)
    released: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * period // shares[name]), name, block))
        _, name, block = heapq.heappop(released)
        slots.append((name, block))
        if block + 1 < shares[name]:
            heapq.heappush(waiting, ((block + 1) * period // shares[name], name, block + 1))
    return slots


def tempered_shares(sizes: Mapping[str, int], exponent: float = 0.5, period: int = PERIOD) -> dict[str, int]:
    """Shares that follow size ** exponent: below 1, small sources come more often than their size."""
    weights = {name: max(size, 1) ** exponent for name, size in sizes.items()}
    total = sum(weights.values()) or 1
    return {name: max(1, round(period * weight / total)) for name, weight in weights.items()}


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``docs`` with each row's source, its size, and the key that orders the rows of a source."""
    return docs.withColumns(
        {
            "_source": F.coalesce(F.col(source_col).cast("string"), F.lit("\0")),
            "_size": F.coalesce(F.length(text_col), F.lit(0)).cast("long"),
            "_key": F.xxhash64(id_col, F.length(text_col)),
        }
    )


def _totals(keyed: DataFrame) -> list[Row]:
    return keyed.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()


def _whole_shares(totals: list[Row], shares: Mapping[str, int] | None) -> dict[str, int]:
    sizes = {row["_source"]: row["size"] for row in totals}
    if shares is None:
        shares = tempered_shares(sizes)
    return {source: max(1, int(shares.get(source, 1))) for source in sizes}


def _size_before(*keys: str, order: list[str | Column], size: str) -> Column:
    rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(rows), F.lit(0))


def _with_starts(keyed: DataFrame, totals: list[Row], id_col: str) -> DataFrame:
    """Add mix_start, the characters that come before a row in its source.

    Rows are summed up within ranges of keys first, so that no task orders a whole source.
    """
    bits = max(1, (sum(row["rows"] for row in totals) // GROUP_ROWS).bit_length())
    grouped = keyed.withColumn("_group", F.shiftright("_key", 64 - bits))
    starts = (
        grouped.groupBy("_source", "_group")
        .agg(F.sum("_size").alias("_total"))
        .select("_source", "_group", _size_before("_source", order=["_group"], size="_total").alias("_before"))
    )
    inside = _size_before("_source", "_group", order=["_key", id_col], size="_size")
    return (
        grouped.withColumn("_inside", inside)
        .join(starts, ["_source", "_group"])
        .withColumn("mix_start", F.col("_before") + F.col("_inside"))
    )


def _with_slots(started: DataFrame, shares: Mapping[str, int], block_chars: int) -> DataFrame:
    """Add mix_block and mix_slot, which follow from a row's source and mix_start."""
    slots = pd.DataFrame(schedule(shares), columns=["_source", "_turn"]).rename_axis("_slot").reset_index()
    table = from_driver(started.sparkSession, slots)
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    return (
        started.withColumn("mix_block", F.floor(F.col("mix_start") / block_chars))
        .withColumn("_share", share[F.col("_source")])
        .withColumn("_turn", F.col("mix_block") % F.col("_share"))
        .join(F.broadcast(table), ["_source", "_turn"])
        .withColumn(
            "mix_slot", F.floor(F.col("mix_block") / F.col("_share")) * sum(shares.values()) + F.col("_slot")
        )
    )


def mix_sources(
    docs: DataFrame,
    shares: Mapping[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Every row of ``docs`` with three more columns: mix_block, mix_slot and mix_start.

    Read in the order of (mix_slot, mix_start), the rows have the target mix. mix_block is the row's
    block within its source and mix_start its first character there. ``shares`` maps each source to a
    whole number; a source that is not named gets 1. Without ``shares`` they follow the square root of
    the sources' sizes. The table of sources is collected, so there should be thousands at most. Null
    is a source of its own. Null and empty texts take no room and stay with their neighbours. An empty
    table gives an empty result. Columns of the same names are replaced.
    """
    docs = docs.drop("mix_block", "mix_slot", "mix_start")
    keyed = _keyed(docs, id_col, text_col, source_col)
    totals = _totals(keyed)
    if not totals:
        none = F.lit(None).cast("long")
        return docs.select("*", none.alias("mix_block"), none.alias("mix_slot"), none.alias("mix_start"))
    placed = _with_slots(_with_starts(keyed, totals, id_col), _whole_shares(totals, shares), block_chars)
    return placed.select(*docs.columns, "mix_block", "mix_slot", "mix_start")


def in_mixed_order(
    docs: DataFrame,
    shares: Mapping[str, int] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_chars: int = BLOCK_CHARS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """The rows of ``docs``, sorted into the target mix; written out, the files hold it in order.

    The mix is worked out on keys and sizes alone and cut into stretches of about ``part_chars``. Per
    source, a stretch is a range of keys, so each text goes straight to its stretch and moves only once.
    The collected table of ranges has a row per source and stretch. Odd rows are treated as in mix_sources.
    """
    keyed = _keyed(docs, id_col, text_col, source_col)
    totals = _totals(keyed)
    if not totals:
        return docs
    shares = _whole_shares(totals, shares)
    parts = 1 + sum(row["size"] for row in totals) // part_chars
    narrow = _with_starts(keyed.select("_source", "_size", "_key", id_col), totals, id_col)
    ranges = (
        _with_slots(narrow, shares, block_chars)
        .groupBy("_source", "_key")
        .agg(F.min("mix_slot").alias("mix_slot"), F.min("mix_start").alias("mix_start"))
        .repartitionByRange(parts, "mix_slot")
        .groupBy("_source", F.spark_partition_id().alias("_part"))
        .agg(F.min("_key").alias("_first"), F.min("mix_start").alias("_before"))
        .orderBy("_source", "_part")
        .toPandas()
    )
    firsts = {source: (own["_first"].to_numpy(), own["_part"].to_numpy()) for source, own in ranges.groupby("_source")}

    @pandas_udf("int")
    def part_of(sources: pd.Series, keys: pd.Series) -> pd.Series:
        found = np.zeros(len(keys), np.int32)
        for source, rows in sources.groupby(sources).indices.items():
            first, part = firsts[source]
            found[rows] = part[np.searchsorted(first, keys.to_numpy()[rows], side="right") - 1]
        return pd.Series(found)

    before = from_driver(docs.sparkSession, ranges[["_source", "_part", "_before"]])
    started = (
        keyed.withColumn("_part", part_of("_source", "_key"))
        .repartitionByRange(parts, "_part")
        .withColumn("_inside", _size_before("_part", "_source", order=["_key", id_col], size="_size"))
        .join(F.broadcast(before), ["_source", "_part"])
        .withColumn("mix_start", F.col("_before") + F.col("_inside"))
    )
    return _with_slots(started, shares, block_chars).sortWithinPartitions("mix_slot", "mix_start").select(docs.columns)
