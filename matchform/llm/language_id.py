"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import characters, slices

BUCKETS = 1 << 16
ORDERS = (2, 3)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log-probability of every n-gram bucket in each language (languages x buckets); all are equally likely before."""

    languages: list[str]
    log_prob: np.ndarray


def _folded() -> np.ndarray:
    """Code point to its lower-case letter, or to 32 for anything that is not a letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_TABLE: list[np.ndarray] = []


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index, bucket) of every character n-gram, and how many letters each text has.

    Letters are folded to lower case, every other character counts as a space, and runs of spaces
    count once.
    """
    if not _TABLE:
        _TABLE.append(_folded())
    codes, offsets = characters(texts)
    codes = _TABLE[0][codes]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    letters = np.bincount(row[codes != 32], minlength=len(texts))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (row[1:] != row[:-1])
    codes, row = codes[keep], row[keep]
    rows, buckets = [], []
    for n in ORDERS:
        size = max(0, len(codes) - n + 1)
        h = np.full(size, n, np.uint32)
        for k in range(n):
            h = (h ^ codes[k : k + size]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        within = row[:size] == row[n - 1 : n - 1 + size]
        rows.append(row[:size][within])
        buckets.append((h[within] >> np.uint32(7)) & np.uint32(BUCKETS - 1))
    return np.concatenate(rows), np.concatenate(buckets), letters


def fit(sample: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit on (label, text) rows; the rows are a bounded sample, their counts are added up by Spark.

    Without any labelled row the model has no language, and every text is ``und``.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column("label").to_pylist()
            at = 0
            for part in slices(batch.column("text")):
                rows, buckets, _ = letter_grams(part)
                names = np.array(labels[at : at + len(part)], dtype=object)
                at += len(part)
                for name in set(names):
                    mine = (names == name)[rows]
                    totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                    totals[name] += np.bincount(buckets[mine], minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"label": pa.array([name] * len(used), pa.string()), "bucket": used, "n": total[used]}
            )

    counts = (
        sample.select(F.col("label").cast("string"), "text")
        .mapInArrow(count, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["label"].unique())
    matrix = np.full((len(languages), BUCKETS), smoothing)
    for k, name in enumerate(languages):
        mine = counts[counts["label"] == name]
        matrix[k, mine["bucket"].to_numpy()] += mine["n"].to_numpy()
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=1, keepdims=True)))


def identify(text: str | Column, model: LanguageModel, spark) -> Column:
    """Struct column (``lang_pred``, ``score``) for a text column.

    ``score`` is the posterior probability of the predicted language. Texts of over 20 n-grams count
    as 20 average ones, so that long texts do not all end at 1. A NULL text, a text without a letter
    and an untrained model give ``und`` with score 0. Ties go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, scores = [], []
        for part in slices(texts):
            rows, buckets, letters = letter_grams(part)
            size = len(part)
            if not model.languages:
                names += [UNKNOWN] * size
                scores.append(np.zeros(size))
                continue
            total = np.stack([np.bincount(rows, each[buckets], size) for each in model.log_prob], axis=1)
            grams = np.bincount(rows, minlength=size)[:, None]
            total = total * np.minimum(1, 20 / np.maximum(grams, 1))
            best = total.argmax(axis=1)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            known = letters > 0
            names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
            scores.append(np.where(known, 1 / odds.sum(axis=1), 0.0))
        score = np.concatenate(scores) if scores else np.zeros(0)
        columns = [pa.array(names, pa.string()), pa.array(score, pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    # so marked, a filter on the result does not run the function a second time
    return predict.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
