"""Near-duplicate texts by SimHash fingerprints.

Two texts are linked if their 64-bit fingerprints differ in few bits. To find linked fingerprints
without comparing all, each is mapped to the numbers of ones in its 32 two-bit segments. The Manhattan
distance of two such vectors is never above the number of differing bits, so it bounds the search: the
vectors are cut into blocks, and as every block that differs costs at least one bit, two linked
fingerprints agree in all but ``max_bits`` blocks. Each choice of agreeing blocks is a grid whose cells
are joined; inside a cell the differing bits are counted exactly.

Equal fingerprints are one entry from the start. A cell gives a spanning forest of its links, never all
pairs, and a large cell is cut into tiles that different tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorewell.llm.components import connected_components
from scorewell.llm.tables import written

#: Blocks that must agree in a grid, at least. More make smaller cells and more grids.
AGREEING_BLOCKS = 3
#: Comparisons of two fingerprints that take as long as moving one into a cell.
COMPARED_PER_MOVED = 1000
#: Fingerprints of a cell that one tile holds.
TILE = 2048
_EVEN_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned SimHash of a text's word shingles, letters A to Z lower-cased; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    if len(words) <= shingle:
        bounds = [(0, len(joined))]
    else:
        starts = np.concatenate([[0], ends[:-1] + 1])
        bounds = list(zip(starts.tolist(), ends[shingle - 1 :].tolist()))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(bounds), 1 << 16):
        part = [digest(joined[a:b], seed) for a, b in bounds[i : i + (1 << 16)]]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bounds), bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def agreeing_blocks(n_prints: int, max_bits: int) -> int:
    """How many blocks should agree in a grid so that ``n_prints`` fingerprints take the least work.

    A count of ones in two random bits carries one and a half bits, which tells the size of a cell.
    """

    def work(agreeing: int) -> float:
        cell = n_prints / 2 ** (48 * agreeing / (agreeing + max_bits))
        return comb(agreeing + max_bits, agreeing) * (COMPARED_PER_MOVED + cell)

    return min(range(AGREEING_BLOCKS, max(AGREEING_BLOCKS + 1, 33 - max_bits)), key=work)


def grid_masks(max_bits: int, agreeing: int = AGREEING_BLOCKS) -> list[int]:
    """For each choice of agreeing blocks, the bits of the segment counts in them."""
    blocks = np.array_split(np.arange(32), max_bits + agreeing)
    masks = [sum(3 << (2 * int(s)) for s in block) for block in blocks]
    return [_signed(sum(chosen)) for chosen in combinations(masks, agreeing)]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect everything that links of at most ``max_bits`` bits connect."""
    links = []
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((one ^ rest).view(np.uint64)) <= max_bits
            if near.any():
                links.extend((int(one), int(other)) for other in rest[near])
                reached.extend(rest[near])
                rest = rest[~near]
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int, agreeing: int = AGREEING_BLOCKS) -> DataFrame:
    """From distinct ``fingerprint`` values, pairs (a, b) that connect all linked ones.

    ``agreeing`` changes how much work that is, not what is found.
    """
    bits = F.col("fingerprint")
    one, other = (b.bitwiseAND(F.lit(_EVEN_BITS)) for b in (bits, F.shiftrightunsigned(bits, 1)))
    counts = F.shiftleft(one.bitwiseAND(other), 1).bitwiseOR(one.bitwiseXOR(other))
    keys = F.array(*(counts.bitwiseAND(F.lit(mask)) for mask in grid_masks(max_bits, agreeing)))
    cells = prints.select("fingerprint", F.posexplode(keys).alias("grid", "cell"))
    shared = cells.groupBy("grid", "cell").count().where(F.col("count") > 1)
    tiles = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    tiled = (
        cells.join(shared, ["grid", "cell"])
        .withColumn("_own", own)
        .select("grid", "cell", "fingerprint", "_own", F.explode(F.sequence(F.lit(0), tiles - 1)).alias("_other"))
        .groupBy("grid", "cell", F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch["members"] for link in spanning_links(np.unique(members), max_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return tiled.mapInPandas(link, "a long, b long").distinct()


def _grouped(
    docs: DataFrame, shingle: int, max_bits: int, seed: int, id_col: str, text_col: str, *more: Column
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, fingerprint, ``more``, and its group as root and component_id."""

    @pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _signed(fingerprint(text, shingle, seed))).astype("int64")

    prints = printed(F.coalesce(text_col, F.lit(""))).alias("fingerprint")
    marked = written(docs.select(id_col, prints, *more), "simhash")
    prints = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    links = linked_fingerprints(prints.select("fingerprint"), max_bits, agreeing_blocks(marked.count(), max_bits))
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = members.groupBy("root").agg(F.min("_first").alias("component_id"))
    return marked.join(members.join(firsts, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def simhash_groups(
    docs: DataFrame,
    shingle: int = 3,
    max_bits: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``id_col``, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id that can be reached over links of at most ``max_bits`` differing
    bits, the row's own included. Null, empty and blank texts have fingerprint zero and are linked like
    any other. Null ids are never the smallest; a group with null ids only has a null component. Repeated
    rows give repeated results. An empty table gives an empty result.
    """
    return _grouped(docs, shingle, max_bits, seed, id_col, text_col).select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest id.

    Ids need not be unique. Of several texts with that id in the group one stays, and of rows that repeat
    both id and text as well. Null ids come last, so a group without any other id keeps one such row.
    """
    text_key = F.xxhash64(text_col).alias("text_key")
    grouped = _grouped(docs, shingle, max_bits, 42, id_col, text_col, text_key)
    is_first = F.col(id_col).eqNullSafe(F.col("component_id"))
    found = grouped.where(is_first).groupBy("root", id_col, "text_key").count()
    chosen = found.groupBy("root").agg(F.min("text_key").alias("chosen"))
    # Stored, its size is known: Spark broadcasts it if it is small, and the texts need not move.
    gone = written(
        grouped.join(chosen, "root")
        .where(~is_first | (F.col("text_key") != F.col("chosen")))
        .select(F.col(id_col).alias("gone_id"), F.col("text_key").alias("gone_key"))
        .distinct(),
        "gone",
    )

    def same(keys: DataFrame) -> Column:
        name, key = keys.columns
        return docs[id_col].eqNullSafe(keys[name]) & (F.xxhash64(docs[text_col]) == keys[key])

    repeated = written(found.where("count > 1").select(F.col(id_col).alias("again_id"), "text_key"), "repeated")
    kept = docs.join(gone, same(gone), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, same(repeated), "left_anti").union(once)
