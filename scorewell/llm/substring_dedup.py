"""Removing passages that occur more than once anywhere in a corpus.

A passage is a window of ``width`` consecutive words. Every word covered by a window whose word
sequence also starts somewhere else, in the same text or another, is removed.

Comparing all windows would move a hash per word of the corpus. Instead, shorter anchors are hashed
only at the positions of a difference cover: a set D of residues modulo a period v in which every
offset modulo v occurs as a difference. Whatever their places, two equal windows then hold an equal
anchor at a position that is in the cover on both sides. Only windows around repeated anchors are
hashed in full and compared.

Texts are dealt into blocks of about ``BLOCK_ROWS`` rows. A block sends each of its distinct hashes
once (twice if it repeats inside the block) to the task that owns that hash, and gets back those that
repeat. So a passage found in a third of all texts is a few values per block, never a huge group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm.words import split_words, window_hashes, word_hashes

#: Perfect difference sets: period -> residues whose differences give every offset modulo the period.
DIFFERENCE_COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}
#: Rows whose texts are handled together.
BLOCK_ROWS = 1024
#: Blocks whose hashes are compared in one group.
BLOCKS_PER_OWNER = 8

_HASHES = "owner long, block long, hashes binary"
_REPEATED = "block long, hashes binary"


def cover_for(width: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least 0.4 of the window."""
    fitting = [v for v in DIFFERENCE_COVERS if width - v + 1 >= 0.4 * width]
    if not fitting:
        raise ValueError(f"width must be at least 4 words, not {width}")
    return max(fitting), DIFFERENCE_COVERS[max(fitting)]


def anchor_positions(n_anchors: int, width: int) -> np.ndarray:
    """The positions below ``n_anchors`` that are in the cover."""
    period, residues = cover_for(width)
    return np.flatnonzero(np.isin(np.arange(n_anchors) % period, residues))


def _anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    if len(hashes) < width:  # no window, so nothing that an anchor could lead to
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = window_hashes(hashes, width - cover_for(width)[0] + 1)
    at = anchor_positions(len(found), width)
    return at, found[at]


def _in_sorted(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _candidates(hashes: np.ndarray, width: int, repeated: np.ndarray) -> np.ndarray:
    """Hashes of the windows that hold an anchor of the sorted ``repeated``."""
    at, anchors = _anchors(hashes, width)
    at = at[_in_sorted(anchors, repeated)]
    if not len(at):
        return np.zeros(0, np.uint64)
    windows = window_hashes(hashes, width)
    near = np.zeros(len(windows) + width + 1, np.int64)
    np.add.at(near, np.maximum(at - cover_for(width)[0] + 1, 0), 1)
    np.add.at(near, at + 1, -1)
    return windows[np.cumsum(near)[: len(windows)] > 0]


def covered_words(hashes: np.ndarray, width: int, repeated: np.ndarray) -> np.ndarray:
    """For each word, whether a window of the sorted ``repeated`` covers it."""
    starts = np.flatnonzero(_in_sorted(window_hashes(hashes, width), repeated))
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges)[:-1] > 0


def _sent(found: list[np.ndarray], block: int, owners: int) -> pd.DataFrame:
    """The block's distinct hashes by owner, those that repeat inside the block twice."""
    values, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
    values = np.concatenate([values, values[counts > 1]])
    owner = (values % np.uint64(owners)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    names, starts = np.unique(owner[order], return_index=True)
    parts = np.split(values[order], starts[1:]) if len(names) else []
    return pd.DataFrame({"owner": names, "block": block, "hashes": [p.tobytes() for p in parts]})


def _joined(binaries: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(binaries), np.uint64)


def _repeated_of(group: pd.DataFrame) -> pd.DataFrame:
    """Of the hashes sent to one owner, those that occur twice or more, for each block that sent them."""
    values, counts = np.unique(_joined(group["hashes"]), return_counts=True)
    values = values[counts > 1]
    answers = []
    for sent in group["hashes"]:
        own = np.unique(np.frombuffer(sent, np.uint64))
        answers.append(own[np.isin(own, values, assume_unique=True)].tobytes())
    found = pd.DataFrame({"block": group["block"], "hashes": answers})
    return found[found["hashes"].str.len() > 0]


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``id_col``, n_words, n_removed, kept_text, kept_sha256.

    kept_text holds the words that stay, joined by one space, and kept_sha256 is its SHA-256 in
    lowercase hex. Null and empty texts have no words and keep an empty text; texts shorter than
    ``width`` words stay whole. Rows with a null or repeated id are judged like all others. An empty
    table gives an empty result.
    """
    blocks = max(1, -(-docs.count() // BLOCK_ROWS))
    owners = max(1, blocks // BLOCKS_PER_OWNER)
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(blocks)).alias("block"),
    )
    id_type = texts.schema["id"].dataType.simpleString()

    def hashes_of(group: pd.DataFrame) -> list[np.ndarray]:
        return [word_hashes(split_words(text)) for text in group["text"]]

    def send_anchors(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _sent([_anchors(h, width)[1] for h in hashes_of(group)], key[0], owners)

    def send_windows(key: tuple, group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        repeated = np.sort(_joined(answers["hashes"]))
        if group.empty or not len(repeated):
            return _sent([], key[0], owners)
        return _sent([_candidates(h, width, repeated) for h in hashes_of(group)], key[0], owners)

    def cut(key: tuple, group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        repeated = np.sort(_joined(answers["hashes"]))
        rows = []
        for name, text in zip(group["id"], group["text"]):
            words = split_words(text)
            gone = covered_words(word_hashes(words), width, repeated) if len(words) >= width else np.zeros(0, bool)
            removed = int(gone.sum())
            kept = b" ".join([w for w, g in zip(words, gone) if not g] if removed else words)
            rows.append((name, len(words), removed, kept.decode(), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    def answers_to(sent: DataFrame) -> DataFrame:
        return sent.groupBy("owner").applyInPandas(_repeated_of, _REPEATED)

    def with_answers(function: Callable, answers: DataFrame, schema: str) -> DataFrame:
        return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(function, schema)

    anchors = answers_to(texts.groupBy("block").applyInPandas(send_anchors, _HASHES))
    windows = answers_to(with_answers(send_windows, anchors, _HASHES))
    out = f"id {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return with_answers(cut, windows, out).withColumnRenamed("id", id_col)
