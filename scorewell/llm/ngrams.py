"""Hashed word n-grams of a text, the features of the quality models.

A text's features are its words and word pairs, and the same of their shapes: capitals, other letters
and digits each become one character and signs stay. Shapes let a model judge words it has never met.
"""

from __future__ import annotations

import numpy as np

from scorewell.llm.words import window_hashes, word_hashes

#: Features are numbered below 2 ** FEATURE_BITS.
FEATURE_BITS = 18


def _shape(byte: int) -> int:
    char = chr(byte)
    if byte > 127 or "a" <= char <= "z":
        return ord("a")
    if "A" <= char <= "Z":
        return ord("A")
    return ord("0") if char.isdigit() else byte


_SHAPES = bytes(_shape(byte) for byte in range(256))


def feature_numbers(text: str | None, words: np.ndarray | None = None) -> np.ndarray:
    """The number of every feature occurrence; ``words`` may give the hashes of the text's words."""
    data = text.encode() if text else b""
    if words is None:
        words = word_hashes(data.split())
    shapes = word_hashes(data.translate(_SHAPES).split())
    found = (words, window_hashes(words, 2), shapes * np.uint64(3), window_hashes(shapes, 2) * np.uint64(5))
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
