"""Periodic runs against a search over all periods."""

import random

import numpy as np
import pytest

from scorewell.llm.periodic_runs import WaveletTree, find_periodic_runs, find_runs


def brute_force_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            if length >= max(6, 4 * period) and all(stretch[:-p] != stretch[p:] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def text_with_runs(chance):
    """An invented text of few different words with repeated passages."""
    words = []
    for _ in range(chance.randrange(1, 6)):
        words += [f"w{chance.randrange(5)}" for _ in range(chance.randrange(20))]
        passage = [f"w{chance.randrange(3)}" for _ in range(chance.randrange(1, 12))]
        words += (passage * 9)[: chance.randrange(1, 9 * len(passage))]
    return words


def test_runs_of_random_texts():
    chance = random.Random(5)
    for _ in range(100):
        words = text_with_runs(chance)
        found = find_runs(np.array([int(word[1:]) for word in words]))
        assert list(map(tuple, found.T.tolist())) == brute_force_runs(words), words


def test_ranges_of_a_wavelet_tree():
    chance = np.random.default_rng(1)
    values = chance.permutation(50)
    low, high = np.sort(chance.integers(0, 51, (2, 300)), axis=0)
    low, high = low[low < high], high[low < high]
    limit = chance.integers(0, 50, len(low))
    n = limit % (high - low)
    tree = WaveletTree(values)
    ranges = [np.sort(values[a:b]) for a, b in zip(low, high)]
    assert tree.count_below(low, high, limit).tolist() == [(r < x).sum() for r, x in zip(ranges, limit)]
    assert tree.nth(low, high, n).tolist() == [r[i] for r, i in zip(ranges, n)]


@pytest.mark.parametrize("chunk_words", [1, 1 << 17])
def test_runs_of_a_table(documents, odd_texts, chunk_words):
    chance = random.Random(chunk_words)
    texts = [*odd_texts[:8], "the cat sat " * 100, "a b " * 3, "a b " * 4, "x x x x x", *(" ".join(text_with_runs(chance)) for _ in range(60))]
    ids = [None, 1, 1, *range(3, len(texts))]
    found = find_periodic_runs(documents(texts, ids), chunk_words=chunk_words).collect()
    assert [(r.doc_id, r.text, r.block) for r in found] == [(i, t, 1) for i, t in zip(ids, texts)]
    for row in found:
        words = (row.text or "").split()
        assert row.n_words == len(words)
        assert [tuple(run) for run in row.runs] == brute_force_runs(words)
        assert row.collapsed_text == collapsed(words, row.runs)


def test_very_long_texts_and_an_empty_table(documents):
    periods = " ".join(f"w{i % 50_000}" for i in range(300_000))
    found = find_periodic_runs(documents(["stuck " * 500_000, periods])).collect()
    assert [[tuple(run) for run in row.runs] for row in found] == [[(0, 500_000, 1)], [(0, 300_000, 50_000)]]
    assert found[0].collapsed_text == "stuck" and len(found[1].collapsed_text.split()) == 50_000
    assert find_periodic_runs(documents([])).collect() == []
