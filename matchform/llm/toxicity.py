"""Toxicity scores from logistic regression, fitted with FTRL-proximal on hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero, so
the fitted model is a short list of (bucket, weight) pairs that is cheap to broadcast.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import FOLD_CASE, NOT_ALPHANUMERIC, inside_text, ngrams, slices, words

BUCKETS = 1 << 20
#: (words in the n-gram, words skipped after the first): single words, word pairs, pairs around one word.
GRAMS = ((1, 0), (2, 0), (2, 1))


class ToxicityModel(NamedTuple):
    """Non-zero weights and the intercept."""

    bucket: np.ndarray
    weight: np.ndarray
    intercept: float


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every word n-gram and skip-gram; case and punctuation do not count."""
    found = words(texts, NOT_ALPHANUMERIC, FOLD_CASE)
    rows, buckets = [], []
    for n, skip in GRAMS:
        keep = inside_text(found.row, n + skip)
        rows.append(found.row[: len(keep)][keep])
        buckets.append((ngrams(found.hash, n, skip)[keep] >> np.uint64(40)).astype(np.int64) & (BUCKETS - 1))
    return np.concatenate(rows), np.concatenate(buckets)


def fit(
    sample: DataFrame, alpha: float = 0.5, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0, passes: int = 5
) -> ToxicityModel:
    """Fit on a bounded sample of (key, label, text) rows with labels 0 and 1.

    The online updates depend on the order of the rows, so one task sees the whole sample, sorted by
    a hash of the key. Without rows the model scores every text 0.5.
    """

    def learn(batches):
        texts: list[np.ndarray] = []
        truth: list[int] = []
        for batch in batches:
            truth += batch.column("label").to_pylist()
            for part in slices(batch.column("text")):
                rows, buckets = gram_buckets(part)
                each = np.unique(rows * BUCKETS + buckets)
                texts += np.split(each % BUCKETS, np.searchsorted(each // BUCKETS, np.arange(1, len(part))))
        z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
        free = np.zeros(BUCKETS + 1)
        free[:BUCKETS] = l1  # the intercept is not shrunk

        def weights(at: np.ndarray) -> np.ndarray:
            pull = np.maximum(np.abs(z[at]) - free[at], 0)
            return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2)

        for _ in range(passes):
            for at, y in zip(texts, truth):
                at = np.append(at, BUCKETS)
                w = weights(at)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                n[at] += g * g
        everything = weights(np.arange(BUCKETS + 1))
        used = np.union1d(np.flatnonzero(everything), [BUCKETS])
        yield pa.RecordBatch.from_pydict({"bucket": used, "weight": everything[used]})

    ordered = (
        sample.select(F.col("label").cast("int"), "text", F.xxhash64("key").alias("place"), "key")
        .where(F.col("label").isin(0, 1))
        .repartition(1)
        .sortWithinPartitions("place", "key")
        .select("label", "text")
    )
    fitted = ordered.mapInArrow(learn, "bucket long, weight double").toPandas().sort_values("bucket")
    bucket, weight = fitted["bucket"].to_numpy(), fitted["weight"].to_numpy()
    return ToxicityModel(bucket[:-1], weight[:-1], float(weight[-1]) if len(weight) else 0.0)


def toxicity(text: str | Column, model: ToxicityModel, spark) -> Column:
    """Probability (0 to 1) that a text is toxic; each n-gram counts once. NULL counts as empty text,
    and a text without words gets the intercept's probability."""
    shared = spark.sparkContext.broadcast(model)
    dense: list[np.ndarray] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not dense:
            dense.append(np.zeros(BUCKETS))
            dense[0][model.bucket] = model.weight
        out = [np.zeros(0)]
        for part in slices(texts):
            rows, buckets = gram_buckets(part)
            used = dense[0][buckets] != 0
            each = np.unique(rows[used] * BUCKETS + buckets[used])
            total = np.bincount(each // BUCKETS, dense[0][each % BUCKETS], len(part)) + model.intercept
            out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return pa.array(np.concatenate(out), pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)
