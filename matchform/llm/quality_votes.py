"""Quality scores by a similarity-weighted vote of the nearest labelled texts in a latent-semantic space.

Texts are described by the shapes of their words (letters, capitals, digits and the punctuation in
between) and by immediate repetition, which carries over between languages. A truncated singular
value decomposition of a labelled sample gives the latent space.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import inside_text, ngrams, slices, text_bytes, words

BUCKETS = 1 << 10
DIMENSIONS = 48


class VoteModel(NamedTuple):
    """Projection into the latent space and the labelled unit vectors in it."""

    weight: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


#: Byte to shape: lower-case letters and non-ASCII bytes, capitals and digits are each one class.
_SHAPE = np.array(
    [ord("A") if chr(b).isupper() and b < 128 else ord("0") if chr(b).isdigit() and b < 128 else ord("a") if b >= 128 or chr(b).isalpha() else b for b in range(256)],
    np.uint8,
)


def shapes(texts: pa.Array) -> pa.Array:
    """Texts with each run of one character class cut to one character: ``Tion,### x1`` becomes ``Aa,# a0``."""
    data, offsets = text_bytes(texts)
    data = _SHAPE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = data[1:] != data[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    keep[starts] = True
    place = np.concatenate([[0], np.cumsum(keep)])[offsets]
    buffers = [None, pa.py_buffer(place.astype(np.int64)), pa.py_buffer(data[keep])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def shape_counts(texts: pa.Array) -> np.ndarray:
    """Square-rooted shares of the hashed features of each text (texts x buckets)."""
    shaped, plain = words(shapes(texts)), words(texts)
    rows, keys = [shaped.row], [ngrams(shaped.hash, 1)]
    pair = inside_text(shaped.row, 2)
    rows.append(shaped.row[: len(pair)][pair])
    keys.append(ngrams(shaped.hash, 2)[pair])
    same = np.flatnonzero(inside_text(plain.row, 2) & (plain.hash[1:] == plain.hash[:-1])) if len(plain.row) else []
    rows.append(plain.row[same] if len(same) else np.zeros(0, np.int64))
    keys.append(np.zeros(len(same), np.uint64))
    flat = np.concatenate(rows) * BUCKETS + (np.concatenate(keys) >> np.uint64(32)).astype(np.int64) % BUCKETS
    counts = np.bincount(flat, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit(sample: DataFrame) -> VoteModel:
    """Fit on a bounded sample of (key, label, text) rows with labels 0 and 1.

    Only the hashed feature vectors of the sample reach the driver. Without rows every score is 0.5.
    """

    def describe(batches):
        for batch in batches:
            labels, keys, at = batch.column("label"), batch.column("key"), 0
            for part in slices(batch.column("text")):
                rows = shape_counts(part)
                packed = pa.array([r.tobytes() for r in rows], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(at, len(part)), labels.slice(at, len(part)), packed], names=["key", "label", "features"]
                )
                at += len(part)

    rows = (
        sample.select(F.col("key").cast("string"), F.col("label").cast("int"), "text")
        .where(F.col("label").isin(0, 1))
        .mapInArrow(describe, "key string, label int, features binary")
        .toPandas()
        .sort_values("key")
    )
    if not len(rows):
        return VoteModel(np.ones(BUCKETS), np.zeros((BUCKETS, 1)), np.zeros((0, 1)), np.zeros(0))
    counts = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, BUCKETS).astype(np.float64)
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    scaled = counts * weight
    values, vectors = np.linalg.eigh(scaled.T @ scaled)
    projection = vectors[:, np.argsort(-values)[:DIMENSIONS]]
    return VoteModel(weight, projection, _unit(scaled @ projection), rows["label"].to_numpy(np.float64))


def votes(text: str | Column, model: VoteModel, spark, neighbours: int = 25) -> Column:
    """Share (0 to 1) of label 1 among the nearest labelled texts, each weighted by its cosine.

    The cosine to every labelled vector is computed exactly, in blocks of texts. Texts without words
    point nowhere and get the labels' plain mean, as do texts that no labelled vector resembles.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        out = [np.zeros(0)]
        for part in slices(texts, 1 << 20):
            for at in range(0, len(part), 512):
                block = part.slice(at, 512)
                if not len(model.labels):
                    out.append(np.full(len(block), 0.5))
                    continue
                cosine = _unit((shape_counts(block) * model.weight) @ model.projection) @ model.vectors.T
                k = min(neighbours, len(model.labels))
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8
                total = weight.sum(axis=1)
                share = (weight * model.labels[near]).sum(axis=1) / np.maximum(total, 1e-12)
                out.append(np.where(total > 1e-9, np.clip(share, 0, 1), model.labels.mean()))
        return pa.array(np.concatenate(out), pa.float64())

    return score(F.col(text) if isinstance(text, str) else text)
