"""Exact nearest vectors by inner product over a bit-sliced index.

Vectors are quantised to whole numbers. Of a block of rows, the index keeps for every dimension one
bitmap per binary digit. A query's scores for all rows of the block are then sums of shifted bitmaps,
added digit by digit with and, or and exclusive-or, 64 rows at a time. The best rows are read off the
digits of the sum from the highest down: rows with a one go before rows with a zero. Rows that tie at
the end are resolved by their ids.

All blocks of queries meet all blocks of rows. Each meeting gives ``k`` rows for a query at most.
"""

from __future__ import annotations

from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of the index.
BLOCK_ROWS = 1 << 16
#: Queries that meet a block in one task, at least and at most. The index is copied for every block of queries,
#: so there are only as many as keep all cores busy.
BLOCK_QUERIES = 256
MOST_QUERIES = 1 << 15
#: Scores are ordered as unsigned numbers of so many bytes, so that none is too large.
ORDER_BYTES = 20


def _padded(vectors: pd.Series, width: int) -> np.ndarray:
    table = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(table, vectors):
        row[: len(vector)] = vector
    return table


def build_slices(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each dimension's lowest value, and bitmaps [dimension, digit, word] of what is above it."""
    low = table.min(axis=0)
    above = (table - low).T.astype(np.uint64)
    digits = max(1, int(above.max()).bit_length())
    rows = -(-table.shape[0] // 64) * 64
    slices = np.zeros((table.shape[1], digits, rows // 64), np.uint64)
    for digit in range(digits):
        bits = np.zeros((table.shape[1], rows), np.uint8)
        bits[:, : table.shape[0]] = (above >> np.uint64(digit)) & np.uint64(1)
        slices[:, digit] = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    return low, slices


def add_slices(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """The digits, lowest first, of every row's score but for a constant.

    A negative factor takes the complement of the dimension's bitmaps, which is the same up to a
    constant. Three bitmaps of one weight become one of that weight and a carry, until two are left.
    """
    weights: dict[int, list[np.ndarray]] = {}
    for positive in (True, False):
        factors = np.abs(query).view(np.uint64) * ((query > 0) == positive)
        for shift in range(int(factors.max()).bit_length()):
            chosen = slices[np.flatnonzero((factors >> shift) & 1)]
            for digit in range(slices.shape[1]):
                part = chosen[:, digit]
                weights.setdefault(shift + digit, []).append(part if positive else ~part)
    total = []
    weight = 0
    while weight <= max(weights, default=-1):
        maps = np.concatenate(weights.get(weight) or [np.zeros((0, slices.shape[2]), np.uint64)])
        while len(maps) > 1:
            third = max(1, len(maps) // 3)
            a, b = maps[:third], maps[third : 2 * third]
            c = maps[2 * third : 3 * third] if len(maps) >= 3 else np.zeros_like(a)
            either = a ^ b
            weights.setdefault(weight + 1, []).append((a & b) | (c & either))
            maps = np.concatenate([either ^ c, maps[3 * third :]])
        total.append(maps[0] if len(maps) else np.zeros(slices.shape[2], np.uint64))
        weight += 1
    return total


def top_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` allowed rows with the highest totals, the first rows of those that tie."""
    sure, open_rows = np.zeros_like(allowed), allowed
    for digit in reversed(total):
        ones = open_rows & digit
        if int(np.bitwise_count(sure).sum()) + int(np.bitwise_count(ones).sum()) >= k:
            open_rows = ones
        else:
            sure = sure | ones
            open_rows = open_rows & ~digit
    rows, ties = (np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (sure, open_rows))
    return np.concatenate([rows, ties[: k - len(rows)]])


def query_blocks(queries: int, blocks: int, cores: int) -> int:
    """In how many blocks the queries meet each of the index's ``blocks``."""
    fewest, most = (max(1, -(-queries // size)) for size in (MOST_QUERIES, BLOCK_QUERIES))
    return max(fewest, min(most, -(-4 * cores // blocks)))


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * x) for every component x; null if the vector or a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    return F.when(finite, whole)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query, the ``k`` other rows with the highest inner product of quantised vectors.

    ``is_query`` tells which rows of ``vectors`` are queries. The result has query_id, rank from 1,
    ``id_col`` and score; equal scores are ranked by id. With fewer rows a query has fewer results.
    Rows take no part if their id or vector is null or a component is null or not finite. Of rows that
    repeat an id one is used. Shorter vectors, also empty ones, count as filled up with zeros. An empty
    table gives an empty result.

    Quantised components and scores are whole numbers of 64 bits. Components beyond count as the largest
    such number. Rows are ranked by their full scores, which are shown as the largest if they are beyond.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).dropna()
    size = rows.agg(F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("q"), F.max(F.size("vector")).alias("w"))
    n, q, width = size.first()
    width = max(1, width or 1)
    blocks = max(1, -(-n // BLOCK_ROWS))
    asked = query_blocks(q or 0, blocks, vectors.sparkSession.sparkContext.defaultParallelism)

    def index(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(text=group["vector"].map(str)).sort_values(["id", "text"])
        group = group.drop_duplicates("id")
        low, slices = build_slices(_padded(group["vector"], width))
        packed = {"ids": group["id"].to_numpy(np.int64), "low": low, "slices": slices}
        return pd.DataFrame({"block": [key[0]], **{name: [part.tobytes()] for name, part in packed.items()}})

    def search(key: tuple, group: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(group) and len(block):
            ids = np.frombuffer(block["ids"][0], np.int64)
            low = np.frombuffer(block["low"][0], np.int64)
            slices = np.frombuffer(block["slices"][0], np.uint64).reshape(width, -1, -(-len(ids) // 64))
            everyone = np.zeros(slices.shape[2] * 64, np.uint8)
            everyone[: len(ids)] = 1
            group = group.assign(text=group["vector"].map(str)).sort_values(["id", "text"]).drop_duplicates("id")
            for name, query in zip(group["id"], _padded(group["vector"], width)):
                allowed = everyone.copy()
                allowed[: len(ids)][ids == name] = 0
                total = add_slices(slices, query)
                best = top_rows(total, np.packbits(allowed, bitorder="little").view("<u8"), k)
                whole = np.int64 if len(total) < 63 else object
                value = np.zeros(len(best), whole)
                for digit, bits in enumerate(total):
                    value += ((bits[best // 64] >> (best % 64).astype(np.uint64)) & np.uint64(1)).astype(whole) << digit
                factors = query.tolist()
                constant = sum(map(mul, factors, low.tolist()))
                constant += sum(f for f in factors if f < 0) * ((1 << slices.shape[1]) - 1)
                for row, above in zip(best, value.tolist()):
                    score = above + constant
                    order = (score + (1 << (8 * ORDER_BYTES - 1))).to_bytes(ORDER_BYTES, "big")
                    found.append((name, int(ids[row]), min(max(score, -(1 << 63)), (1 << 63) - 1), order))
        return pd.DataFrame(found, columns=["query_id", "id", "score", "order"])

    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    sliced = placed.groupBy("block").applyInPandas(index, "block long, ids binary, low binary, slices binary")
    sliced = sliced.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))
    queries = rows.where("asks").withColumn("asked", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(asked)).cast("int"))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = (
        queries.groupBy("block", "asked")
        .cogroup(sliced.groupBy("block", "asked"))
        .applyInPandas(search, "query_id long, id long, score long, order binary")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("order"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
