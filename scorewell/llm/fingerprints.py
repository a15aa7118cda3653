"""Fingerprints that tell how much of one text another holds, however different their lengths are.

A fingerprint keeps the hashes of a text's word shingles that lie below a fixed fraction of all values.
Whether a hash is kept does not depend on the text, so two texts keep the same of what they share, and the
share of kept hashes that they have in common estimates the share of common shingles. The fingerprint of
several texts together is the union of theirs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorewell.llm.words import split_words, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: One hash in so many is kept.
KEPT_ONE_IN = 4
#: Hashes are numbers below 2 ** HASH_BITS.
HASH_BITS = 31
_LIMIT = (1 << HASH_BITS) // KEPT_ONE_IN


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes in ascending order.

    A text of fewer words than a shingle is one shingle. A text with no hash below the limit keeps its
    smallest one, so that different short texts differ; without words nothing is kept.
    """
    words = word_hashes(split_words(text))
    hashes = window_hashes(words, min(len(words), SHINGLE_WORDS)) >> np.uint64(64 - HASH_BITS) if len(words) else words
    kept = hashes[hashes < _LIMIT]
    return np.unique(kept if len(kept) else np.sort(hashes)[:1]).astype(np.int32)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, an array of distinct numbers. Null counts as the empty text."""

    @pandas_udf("array<int>")
    def sketches(texts: pd.Series) -> pd.Series:
        return texts.map(sketch)

    return sketches(F.coalesce(text, F.lit("")))


def merged(one: Column | str, other: Column | str) -> Column:
    """The fingerprint of two texts together, without the shingles across their border."""
    both = F.array_sort(F.array_union(one, other))
    kept = F.filter(both, lambda number: number < _LIMIT)
    return F.when(F.size(kept) > 0, kept).otherwise(F.slice(both, 1, 1))


def containment(part: Column | str, whole: Column | str) -> Column:
    """The estimated share of the first text's shingles that the second has too, from 0 to 1.

    A text without words is in every text.
    """
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def likeness(one: Column | str, other: Column | str) -> Column:
    """The containment of the text with the smaller fingerprint in the other, from 0 to 1.

    Texts with equal fingerprints have likeness 1; texts with and without words have likeness 0.
    """
    shared, smaller = F.size(F.array_intersect(one, other)), F.least(F.size(one), F.size(other))
    empty = F.when(F.size(one) == F.size(other), 1.0).otherwise(0.0)
    return F.when(smaller == 0, empty).otherwise(shared / smaller)


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as eight hexadecimal digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda number: F.lpad(F.lower(F.hex(number)), 8, "0")), "")
