"""A quality score for every text, learnt from labelled ones.

Logistic regression over hashed word n-grams. The weights are learnt one text at a time with
follow-the-regularised-leader updates: each n-gram has its own learning rate, and weights that the
labels give little reason for stay exactly zero. A text's score is then a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from scorewell.llm.ngrams import FEATURE_BITS, feature_numbers

#: Labelled texts that are learnt from, the first in the order of a hash of their ids.
TRAINING_ROWS = 10_000
PASSES = 6
RATE = 1.0
SMOOTHING = 1.0
L1 = 0.02
L2 = 0.1


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features and their weights, which have length one; the last is the same for all texts."""
    numbers, counts = np.unique(feature_numbers(text), return_counts=True)
    values = np.sqrt(counts)
    values = values / max(1.0, float(np.sqrt(counts.sum())))
    return np.append(numbers, 1 << FEATURE_BITS), np.append(values, 0.3)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that follow from the summed gradients z and squared gradients n."""
    shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
    return -shrunk / ((SMOOTHING + np.sqrt(n)) / RATE + L2)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def learn(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weights from rows (label, features, values), which are passed over in a fixed mixed order."""
    z = np.zeros((1 << FEATURE_BITS) + 1)
    n = np.zeros_like(z)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            label, at, values = rows[i]
            weights = _weights(z[at], n[at])
            gradient = (_probability(weights @ values) - label) * values
            rate_change = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / RATE
            z[at] += gradient - rate_change * weights
            n[at] += gradient**2
    return _weights(z, n).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Weights learnt from the texts of ``labels`` (``id_col``, label 0 or 1), ``TRAINING_ROWS`` at most."""
    chosen = labels.select(F.col(id_col).alias("_id"), F.col("label").cast("int").alias("label")).dropna()
    chosen = chosen.groupBy("_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(chosen), "_id")

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [_features(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["_id"],
                    "label": batch["label"],
                    "at": [at.astype(np.int32).tobytes() for at, _ in pairs],
                    "value": [values.astype(np.float32).tobytes() for _, values in pairs],
                }
            )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "at"])
        rows = [
            (label, np.frombuffer(at, np.int32), np.frombuffer(values, np.float32).astype(float))
            for label, at, values in zip(group["label"], group["at"], group["value"])
        ]
        return pd.DataFrame({"weights": [learn(rows).tobytes()]})

    id_type = texts.schema["_id"].dataType.simpleString()
    prepared = texts.mapInPandas(prepare, f"id {id_type}, label int, at binary, value binary")
    fitted = prepared.withColumn("model", F.lit(1)).groupBy("model").applyInPandas(fit, "weights binary").collect()
    if not fitted:
        return np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    return np.frombuffer(fitted[0]["weights"], np.float32)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """One row per input row: ``id_col``, score (0 to 1, higher: label 1 likelier) and predicted.

    ``labels`` has ``id_col`` and ``label``; null labels are skipped, and of several labels of one id
    the lowest counts. Only words decide about a score. Null and empty texts have the score of a text
    about which no word says anything; without labels every score is 0.5. Null and repeated ids pass
    through. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels, id_col, text_col))

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights = shared.value

        def one(text: str) -> float:
            at, values = _features(text)
            return _probability(weights[at] @ values)

        return texts.map(one).astype("float64")

    scored = docs.select(id_col, score(F.coalesce(text_col, F.lit(""))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
