"""Stretches of a text in which the same few words repeat over and over, as stuck generators write them.

A run is a stretch of at least six words that repeats its smallest period four times or more and that no
neighbouring word continues. A run of period q holds a dyadic block, one that starts at a multiple of its
own length, of q to 2q words, and next to the block the same words stand q words earlier or later. So for
every dyadic block the text itself is searched: the occurrences of a block are a range of the suffix
array, and a wavelet tree over that array tells which of them come right before and right after the block.
In a run they form an arithmetic progression whose difference is the period. Each candidate is then
extended as far as its period holds.

Every window of four words in a run occurs again in the text, so only words in such windows are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorewell.llm.words import split_words, window_hashes

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Words in the windows that tell which words to index.
_WINDOW = 4
#: Words that are searched together. A longer text is searched alone.
CHUNK_WORDS = 1 << 17

_FOUND = "n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed_text string"


def suffix_ranges(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and (block, width, low, high) for each dyadic block that occurs again.

    low and high bound the suffixes that start with the block. Suffixes are sorted by their first one,
    two, four... letters, so each step also finds the blocks of its width.
    """
    n = len(letters)
    keys, width, found = letters, 1, []
    low, high = np.empty((2, n), np.int64)
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        sizes = np.diff(starts, append=n)
        low[order], high[order] = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)
        blocks = np.arange(0, n, width)
        blocks = blocks[high[blocks] - low[blocks] > 1]
        found.append(np.stack([blocks, np.full(len(blocks), width), low[blocks], high[blocks]]))
        if len(starts) == n:
            return order, np.concatenate(found, axis=1)
        after = np.zeros(n, np.int64)
        after[: max(0, n - width)] = low[width:] + 1
        keys = low * (n + 1) + after
        width *= 2


class WaveletTree:
    """Answers questions on the values of any range of an array, many at a time."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(max(1, int(values.max()).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self._levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range are below its limit."""
        count = np.zeros(len(low), np.int64)
        for bit, before, zeros in self._levels:
            low_ones, high_ones = before[low], before[high]
            one = (limit >> bit & 1).astype(bool)
            count += np.where(one, high - high_ones - low + low_ones, 0)
            low = np.where(one, zeros + low_ones, low - low_ones)
            high = np.where(one, zeros + high_ones, high - high_ones)
        return count

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of each range that has n smaller ones in it."""
        value = np.zeros(len(low), np.int64)
        for bit, before, zeros in self._levels:
            low_ones, high_ones = before[low], before[high]
            smaller = high - high_ones - low + low_ones
            one = n >= smaller
            n = np.where(one, n - smaller, n)
            value |= one.astype(np.int64) << bit
            low = np.where(one, zeros + low_ones, low - low_ones)
            high = np.where(one, zeros + high_ones, high - high_ones)
        return value


def candidate_periods(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods such that, from the place on, a block stands twice, a period of at most its width apart."""
    order, (blocks, widths, low, high) = suffix_ranges(letters)
    tree = WaveletTree(order)
    rank = tree.count_below(low, high, blocks)
    places, periods = [], []
    for step, exists in ((-1, rank > 0), (1, rank + 1 < high - low)):
        block = blocks[exists]
        neighbour = tree.nth(low[exists], high[exists], rank[exists] + step)
        distance = np.abs(neighbour - block)
        near = distance <= widths[exists]
        places.append(np.minimum(neighbour, block)[near])
        periods.append(distance[near])
    return np.concatenate(places), np.concatenate(periods)


def find_runs(letters: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run, in three rows and by start, then period."""
    runs = [np.zeros((3, 0), np.int64)]
    if len(letters) >= LEAST_WORDS:
        places, periods = candidate_periods(letters)
        order = np.argsort(periods, kind="stable")
        distinct, firsts = np.unique(periods[order], return_index=True)
        for period, some in zip(distinct.tolist(), np.split(places[order], firsts[1:])):
            breaks = np.flatnonzero(letters[:-period] != letters[period:])
            which = np.unique(np.searchsorted(breaks, some))
            ends = np.concatenate([[-1], breaks, [len(letters) - period]])
            start = ends[which] + 1
            length = ends[which + 1] - start + period
            long = length >= max(LEAST_WORDS, LEAST_REPEATS * period)
            runs.append(np.stack([start, length, np.full(len(start), period)])[:, long])
    runs = np.concatenate(runs, axis=1)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _repeating_stretches(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretches in which every window of words occurs again in the text."""
    windows = window_hashes(numbers, _WINDOW)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    edges = np.zeros(len(numbers) + 2, np.int64)
    if len(again):
        starts = np.flatnonzero(np.isin(windows, again))
        edges[starts + 1] += 1
        edges[starts + 1 + _WINDOW] -= 1
    bounds = np.flatnonzero(np.diff(np.cumsum(edges) > 0))
    starts, lengths = bounds[::2], bounds[1::2] - bounds[::2]
    return starts[lengths >= LEAST_WORDS], lengths[lengths >= LEAST_WORDS]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as words."""
    letters, places, owners = [], [], []
    stretches = 0
    for owner, words in enumerate(texts):
        known: dict[bytes, int] = {}
        numbers = np.array([known.setdefault(word, len(known)) for word in words], np.uint64)
        starts, lengths = _repeating_stretches(numbers)
        if len(starts):
            # Each stretch has letters of its own, so that no run goes on in the next one.
            stretch = np.repeat(np.arange(len(starts)), lengths)
            place = np.arange(len(stretch)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            letters.append((stretch + stretches << 32) + numbers[place].astype(np.int64))
            places.append(place)
            owners.append(np.full(len(place), owner))
            stretches += len(starts)
    if not letters:
        return [np.zeros((3, 0), np.int64)] * len(texts)
    runs = find_runs(np.concatenate(letters))
    owner = np.concatenate(owners)[runs[0]]
    runs[0] = np.concatenate(places)[runs[0]]
    return np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))), axis=1)


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The text with only the first period of each run."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[0] + runs[2], 1)
    np.add.at(edges, runs[0] + runs[1], -1)
    gone = np.cumsum(edges) > 0
    return b" ".join([word for word, drop in zip(words, gone.tolist()) if not drop]).decode()


def _chunks(texts: pd.Series, most_words: int) -> Iterator[list[list[bytes]]]:
    """The words of the texts, about so many at a time."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(split_words(text))
        size += len(chunk[-1])
        if size >= most_words:
            yield chunk
            chunk, size = [], 0
    yield chunk


def find_periodic_runs(docs: DataFrame, text_col: str = "text", chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Every row of ``docs`` with n_words, runs and collapsed_text.

    runs is an array of (start, length, period), counted in words from 0, by start, then period.
    collapsed_text holds the words, joined by single spaces, without those that any run repeats after its
    first period. Null, empty and blank texts have no words and no runs. Repeated rows give repeated
    results, and an empty table an empty one. Columns of ``docs`` with the names of new ones are replaced.
    """

    @pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (len(words), *runs, _collapsed(words, runs) if runs.size else b" ".join(words).decode())
            for chunk in _chunks(texts, chunk_words)
            for words, runs in zip(chunk, runs_of_texts(chunk))
        ]
        return pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "periods", "collapsed_text"])

    found = docs.withColumn("_found", search(F.coalesce(text_col, F.lit(""))))
    runs = F.arrays_zip(
        F.col("_found.starts").alias("start"),
        F.col("_found.lengths").alias("length"),
        F.col("_found.periods").alias("period"),
    )
    return found.withColumns(
        {
            "n_words": F.col("_found.n_words"),
            "runs": runs.cast("array<struct<start:bigint,length:bigint,period:bigint>>"),
            "collapsed_text": F.col("_found.collapsed_text"),
        }
    ).drop("_found")
