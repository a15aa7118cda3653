"""Words of a text and fast hashes over runs of words, for code inside tasks.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage
return: exactly what ``bytes.split()`` yields on UTF-8 text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

#: An odd multiplier, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def split_words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def _powers(exponent_bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << exponent_bits
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive items; equal runs have equal hashes.

    Polynomial in an odd base modulo 2**64, read off one running sum, so a window costs the same
    whatever its width.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    up, down = _powers(max(16, int(n).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    mixed = (sums[width:] - sums[:-width]) * down[: n - width + 1]
    return mixed ^ (mixed >> np.uint64(32))
