"""Deciding which texts are good enough to train on.

Two plain rules reject very short texts and texts that repeat themselves. The others are judged by how
much likelier their words are in trusted texts than in the corpus: the log-likelihood ratio of two
multinomials over hashed word n-grams, one counted over the trusted texts, one over all, divided by the
number of n-grams. One fixed threshold then decides for every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorewell.llm.ngrams import FEATURE_BITS, feature_numbers
from scorewell.llm.tables import written
from scorewell.llm.words import split_words, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Texts whose mean log-likelihood ratio is below this are rejected.
LEAST_RATIO = -0.04
#: Occurrences, in trusted texts as in the corpus, that each n-gram is taken to have had before any was
#: counted, so that rare ones say little.
PRIOR = 10
#: Bits, by a hash of ids, in which trusted texts are looked up.
MARK_BITS = 1 << 26
#: Parts in which the n-gram counts are summed.
_SLICES = 64

_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, likelihood_ratio double"
)


def repeated_words(hashes: np.ndarray) -> int:
    """Words in windows of eight words that occur twice or more in the text."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str, log_ratios: np.ndarray) -> tuple[int, int, int, int, int, float]:
    """The values of one text, in the order of the result's columns."""
    data = text.encode()
    words = split_words(text)
    hashes = word_hashes(words)
    blanks = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    ratio = float(log_ratios[feature_numbers(text, hashes)].mean()) if words else 0.0
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(hashes), ratio


def _log_ratios(texts: DataFrame) -> np.ndarray:
    """log(P(n-gram | trusted) / P(n-gram | corpus)) for rows (text, in_corpus, in_trusted).

    The last two tell how often a text counts in each.
    """
    size = (1 << FEATURE_BITS) // _SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        corpus = np.zeros(1 << FEATURE_BITS, np.int64)
        trusted = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text, in_corpus, in_trusted in zip(batch["text"], batch["in_corpus"], batch["in_trusted"]):
                numbers = feature_numbers(text)
                np.add.at(corpus, numbers, in_corpus)
                if in_trusted:
                    np.add.at(trusted, numbers, in_trusted)
        if corpus.any() or trusted.any():
            parts = [(i, corpus[i * size : (i + 1) * size], trusted[i * size : (i + 1) * size]) for i in range(_SLICES)]
            yield pd.DataFrame(
                [(i, a.tobytes(), b.tobytes()) for i, a, b in parts], columns=["part", "corpus", "trusted"]
            )

    def add(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, size), np.int64)
        for batch in batches:
            for row in zip(batch["corpus"], batch["trusted"]):
                sums += np.stack([np.frombuffer(counts, np.int64) for counts in row])
        yield pd.DataFrame({"part": [key[0]], "corpus": [sums[0].tobytes()], "trusted": [sums[1].tobytes()]})

    schema = "part int, corpus binary, trusted binary"
    parts = texts.mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    corpus, trusted = np.zeros((2, 1 << FEATURE_BITS))
    for row in parts:
        at = slice(row["part"] * size, (row["part"] + 1) * size)
        corpus[at] = np.frombuffer(row["corpus"], np.int64)
        trusted[at] = np.frombuffer(row["trusted"], np.int64)
    expected = corpus * (trusted.sum() / max(1, corpus.sum()))
    return np.log((trusted + PRIOR) / (expected + PRIOR)).astype(np.float32)


def _with_trust(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """(text, in_corpus, in_trusted) for the rows of ``texts`` (_id, text).

    A text counts as trusted where it lies if the bit of its id is set, so that it need not move. That is
    wrong for few: the ids are compared, and the texts of those without trust come once more, to be taken
    off the trusted ones again.
    """
    bit = F.pmod(F.xxhash64("_id"), F.lit(MARK_BITS)) + 1
    bucket, at = F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit)
    marks = written(trusted.groupBy(bucket).agg(F.bitmap_construct_agg(at).alias("_bits")), "marks")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    # All marks together take MARK_BITS / 8 bytes at most, however many texts are trusted.
    marked = texts.select("*", bucket).join(F.broadcast(marks), "_bucket", "left")
    marked = marked.select("_id", "text", (F.col("_id").isNotNull() & is_set).alias("_maybe"))
    counted = marked.select("text", F.lit(1).alias("in_corpus"), F.col("_maybe").cast("int").alias("in_trusted"))
    mistaken = marked.where("_maybe").select("_id").distinct().join(trusted, "_id", "left_anti")
    taken_off = marked.where("_maybe").join(written(mistaken, "mistaken"), "_id", "left_semi")
    return counted.union(taken_off.select("text", F.lit(0).alias("in_corpus"), F.lit(-1).alias("in_trusted")))


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_ratio: float = LEAST_RATIO,
) -> DataFrame:
    """Every row of ``docs`` with its measures, base_failed and kept.

    ``trusted`` has a column ``id_col`` with the ids of trusted texts; others, nulls and repeats do no
    harm, and without any trusted text only the plain rules decide. Null and empty texts have no words
    and fail. Null or repeated ids are judged like others. An empty table gives an empty result.
    Columns of ``docs`` with the names of new ones are replaced.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ids = trusted.select(F.col(id_col).try_cast(docs.schema[id_col].dataType).alias("_id")).dropna()
    texts = _with_trust(texts, ids)
    shared = docs.sparkSession.sparkContext.broadcast(_log_ratios(texts))

    @pandas_udf(_MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        names = [column.split()[0] for column in _MEASURES.split(", ")]
        return pd.DataFrame([measure(text, shared.value) for text in texts], columns=names)

    found = docs.withColumn("_m", measures(F.coalesce(text_col, F.lit(""))))
    names = [column.split()[0] for column in _MEASURES.split(", ")]
    found = found.withColumns({name: F.col(f"_m.{name}") for name in names}).drop("_m")
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    return found.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeats).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= least_ratio)
    )
