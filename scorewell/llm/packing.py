"""Packing tokenised texts into as few sequences of fixed length as possible.

Texts longer than a sequence are cut, others stay whole. The pieces are dealt to islands, and on each a
grouping genetic algorithm looks for a packing with few sequences: a child takes over the best-filled
sequences of one parent whole, drops those of the other parent that hold a piece twice, and puts the
pieces that lost their place where they fit best. Full sequences are final. The others migrate whole to
fewer islands, where together they are one of the parents, until one island is left or an epoch no longer
lowers the number of sequences.

Where the texts have an order, each island is a stretch of it and later islands join neighbouring
stretches, so that the sequences, read by their numbers, keep to the order of the texts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm.tables import written

#: Pieces on an island.
ISLAND_PIECES = 2500
PARENTS = 3
CHILDREN = 6
#: A sequence with at most so many free places is final.
FREE_WHEN_FULL = 8
#: Words whose tokens a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: White space that the tokenizer may join with what stands before it.
_LONGER_GAP = re.compile(r"[ \n](?:\s|\Z)")


class WordTokens:
    """Token ids of texts as ``Tokenizer.encode`` gives them, remembering words.

    The tokenizer splits a text before every single space or newline that stands between other
    characters, so the text's tokens are those of its words in a row, each with the space or newline
    before it. Texts with longer white space go through whole.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def forget(self) -> None:
        """Free the memory of the remembered words."""
        self._words = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if _LONGER_GAP.search(text) or any(special in text for special in self._special):
            return self._encoded([text])[0]
        first, *rest = text.replace("\n", " \n").split(" ")
        if len(self._words) > REMEMBERED:
            self.forget()
        new = list(set(rest).difference(self._words))
        if new:
            self._words.update(zip(new, self._encoded([word if word[0] == "\n" else " " + word for word in new])))
        return b"".join([self._encoded([first])[0], *map(self._words.__getitem__, rest)])


@lru_cache(maxsize=2)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """Pieces (number, start, length, CRC-32) of a text's ids; only the first may be short."""
    n = len(ids) // 4
    first = n if n <= capacity else n % capacity or capacity
    starts = [0, *range(first, n, capacity)]
    return [
        (i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))
    ]


class Packing:
    """Bins of one capacity that are filled piece by piece, each piece where it fits best."""

    def __init__(self, sizes: list[int], capacity: int) -> None:
        self.sizes, self.capacity = sizes, capacity
        self.bins: list[list[int]] = []
        self.free: list[int] = []
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._frees = 0  # bit f: some bin has f free places

    def _offer(self, one: int) -> None:
        self._by_free[self.free[one]].append(one)
        self._frees |= 1 << self.free[one]

    def open(self, pieces: list[int], free: int) -> None:
        self.bins.append(pieces)
        self.free.append(free)
        self._offer(len(self.bins) - 1)

    def best_fit(self, pieces: list[int]) -> Packing:
        for piece in pieces:
            size = self.sizes[piece]
            fitting = self._frees >> size
            if not fitting:
                self.open([piece], self.capacity - size)
                continue
            free = size + (fitting & -fitting).bit_length() - 1
            one = self._by_free[free].pop()
            if not self._by_free[free]:
                self._frees &= ~(1 << free)
            self.bins[one].append(piece)
            self.free[one] = free - size
            self._offer(one)
        return self

    def cost(self) -> tuple[int, int]:
        """Fewer bins are better; of as many, those with the free places in few bins."""
        return len(self.bins), -sum(f * f for f in self.free)


def crossed(giver: Packing, taker: Packing) -> Packing:
    """The giver's fuller half of bins, the taker's bins without their pieces, the rest by best fit."""
    child = Packing(taker.sizes, taker.capacity)
    order = sorted(range(len(giver.bins)), key=giver.free.__getitem__)
    placed = set()
    for one in order[: len(order) // 2]:
        child.open(list(giver.bins[one]), giver.free[one])
        placed.update(giver.bins[one])
    displaced = []
    for pieces, free in zip(taker.bins, taker.free):
        if placed.isdisjoint(pieces):
            child.open(list(pieces), free)
        else:
            displaced.extend(piece for piece in pieces if piece not in placed)
    return child.best_fit(sorted(displaced, key=taker.sizes.__getitem__, reverse=True))


def evolve(sizes: list[int], capacity: int, migrated: list[list[int]] | None = None) -> Packing:
    """The best packing found from a few starts and the bins that migrated; the same input gives the same."""
    least = -(-sum(sizes) // capacity)
    chance = np.random.default_rng(len(sizes))
    descending = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    population = [Packing(sizes, capacity).best_fit(descending)]
    if migrated:
        population.append(Packing(sizes, capacity))
        for pieces in migrated:
            population[-1].open(pieces, capacity - sum(sizes[piece] for piece in pieces))
    while len(population) < PARENTS and population[0].cost()[0] > least:
        shaken = np.argsort(-np.array(sizes) * chance.uniform(0.7, 1.3, len(sizes)), kind="stable")
        population.append(Packing(sizes, capacity).best_fit(shaken.tolist()))
    for _ in range(CHILDREN):
        population.sort(key=Packing.cost)
        if population[0].cost()[0] <= least:
            break
        giver, taker = chance.choice(len(population), 2, replace=False)
        population[-1] = min(population[-1], crossed(population[giver], population[taker]), key=Packing.cost)
    return min(population, key=Packing.cost)


def _settling(capacity: int, epoch: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs an island. The pieces of a sequence that is not full get one stretch, so that they stay together."""

    def settle(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "ids_crc32", "id", "piece"], ignore_index=True)
        lengths = group["length"].to_numpy()
        migrated = [rows.tolist() for rows in group.groupby("sequence_id").indices.values()] if epoch else None
        packed = evolve(lengths.tolist(), capacity, migrated)
        places, stretches = group["place"].to_numpy(), group["stretch"].to_numpy(copy=True)
        sequence = np.zeros(len(group), np.int64)
        full = np.zeros(len(group), bool)
        offset = np.zeros(len(group), np.int64)
        in_order = np.argsort([places[pieces].mean() for pieces in packed.bins], kind="stable")
        for number, one in enumerate(in_order):
            pieces, free = packed.bins[one], packed.free[one]
            stretches[pieces] = np.sort(stretches[pieces])[len(pieces) // 2]
            sequence[pieces] = (stretches[pieces[0]] << 36) + (epoch << 24) + number
            offset[pieces] = np.cumsum(lengths[pieces]) - lengths[pieces]
            full[pieces] = free <= FREE_WHEN_FULL
        return group.drop(columns="island").assign(stretch=stretches, sequence_id=sequence, offset=offset, full=full)

    return settle


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    place_col: str | None = None,
) -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id, offset.

    A text is its token ids, then ``end_id``; null and empty texts are just that. start and length count
    ids in the text, ids_crc32 is taken over them as little-endian unsigned 32-bit numbers, and offset
    is the piece's place in its sequence, without gaps. ``tokenizer_path`` names a file of the
    tokenizers library that every executor can open; by default byte_bpe_50k.json in the folder
    ``TOKENIZER_DIR``. Rows with null or repeated ids are packed like all others. An empty table gives
    an empty result.

    ``place_col`` numbers the texts from 0 in an order that the sequences shall follow, by
    sequence_id. Without it they come in no particular order.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    id_type = docs.schema[id_col].dataType.simpleString()
    fields = f"id {id_type}, piece int, start long, length long, ids_crc32 long, place long"

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _tokens(path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = [
                (name, *piece, place)
                for name, text, place in zip(batch["id"], batch["text"], batch["place"])
                for piece in cut(tokens.encode(text) + end, capacity)
            ]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "place"])
        tokens.forget()  # the worker goes on to other tasks

    place = F.col(place_col) if place_col else F.lit(0)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), place.cast("long").alias("place")
    )
    waiting = written(texts.mapInPandas(tokenise, fields), "pieces")
    pieces, last_place = waiting.agg(F.count("*"), F.coalesce(F.max("place"), F.lit(0))).first()
    stretches = max(1, pieces // ISLAND_PIECES)
    if place_col:
        stretch = F.expr(f"place * {stretches} div {last_place + 1}")
    else:
        stretch = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(stretches))
    waiting = waiting.withColumns({"stretch": stretch, "sequence_id": F.lit(0), "offset": F.lit(0), "full": F.lit(False)})

    final = []
    before = pieces + 1
    for epoch in count():
        islands = min(stretches, max(1, waiting.count() // ISLAND_PIECES))
        settled = waiting.withColumn("island", F.expr(f"stretch * {islands} div {stretches}")).groupBy("island")
        settled = settled.applyInPandas(
            _settling(capacity, epoch), f"{fields}, stretch long, sequence_id long, offset long, full boolean"
        )
        settled = written(settled, "packed")
        if islands == 1 or settled.where("offset = 0").count() >= before:
            final.append(settled)
            break
        final.append(settled.where("full"))
        waiting = settled.where("NOT full")
        before = waiting.where("offset = 0").count()
    return reduce(DataFrame.union, final).drop("place", "stretch", "full").withColumnRenamed("id", id_col)
