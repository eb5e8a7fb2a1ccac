"""Quality rules: plain text statistics and a likelihood ratio between trusted texts and the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import WHITE_SPACE, inside_text, mix, ngrams, slices, text_bytes, words

BUCKETS = 1 << 16
ORDER = 4
WINDOW = 8

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_LINE = np.arange(256) == 10


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of every run of four bytes within a text."""
    data, offsets = text_bytes(texts)
    size = max(0, len(data) - ORDER + 1)
    code = np.zeros(size, np.uint32)
    for k in range(ORDER):
        code = (code << np.uint32(8)) | data[k : k + size]
    code *= np.uint32(0x9E3779B1)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    keep = inside_text(row, ORDER)
    return row[:size][keep], ((code ^ (code >> np.uint32(15))) >> np.uint32(8) & np.uint32(BUCKETS - 1))[keep]


def gram_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks count their own rows; Spark adds up the buckets."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(byte_grams(part)[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most one row per bucket
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def log_ratio(trusted: np.ndarray, corpus: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket: log of its share in the trusted texts over its share in the corpus.

    Both multinomials are smoothed towards the corpus, so that a bucket the trusted texts lack is as
    negative as they are large. Without trusted texts every ratio is 0.
    """
    share = (corpus + smoothing) / (corpus + smoothing).sum()
    weight = smoothing * BUCKETS
    return np.log((trusted + weight * share) / (trusted.sum() + weight) / share)


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which entries occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def text_statistics(text: str | Column, ratio: np.ndarray, spark) -> Column:
    """Struct column of counts and the mean log-likelihood ratio of each text.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words inside
    runs of eight words that occur at least twice in the text; ``log_ratio``, the mean over the
    text's n-grams. NULL and empty texts have zeros everywhere.
    """
    shared = spark.sparkContext.broadcast(ratio)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "log_ratio"]

    @F.arrow_udf(", ".join(f"{n} long" for n in names[:-1]).join(["struct<", ", log_ratio double>"]).replace(" long", ":long").replace(" double", ":double"))
    def measure(texts: pa.Array) -> pa.Array:
        out: list[list[np.ndarray]] = []
        for part in slices(texts):
            size = len(part)
            data, offsets = text_bytes(part)
            row = np.repeat(np.arange(size, dtype=np.int32), np.diff(offsets))
            inked = ~WHITE_SPACE[data]
            found = words(part)

            windows = np.flatnonzero(inside_text(found.row, WINDOW))
            keys = mix(ngrams(found.hash, WINDOW)[windows] + found.row[windows].astype(np.uint64))
            twice = windows[_repeats(keys)]
            cover = np.bincount(twice, minlength=len(found.row) + 1) - np.bincount(twice + WINDOW, minlength=len(found.row) + 1)
            repeated = np.cumsum(cover)[: len(found.row)] > 0

            lines = words(part, _NOT_LINE)
            ink = np.concatenate([[0], np.cumsum(inked)])
            full = ink[lines.end] > ink[lines.start]
            line_row = lines.row[full]
            _, earliest = np.unique(mix(lines.hash[full] + line_row.astype(np.uint64)), return_index=True)

            rows, buckets = byte_grams(part)
            grams = np.bincount(rows, minlength=size)
            out.append(
                [
                    np.diff(found.first),
                    np.bincount(row[inked & ((data & 0xC0) != 0x80)], minlength=size),
                    np.bincount(row[SYMBOLS[data]], minlength=size),
                    np.bincount(line_row, minlength=size) - np.bincount(line_row[earliest], minlength=size),
                    np.bincount(found.row[repeated], minlength=size),
                    np.bincount(rows, shared.value[buckets], size) / np.maximum(grams, 1),
                ]
            )
        types = [pa.int64()] * 5 + [pa.float64()]
        columns = [pa.array(np.concatenate([o[k] for o in out]) if out else [], t) for k, t in enumerate(types)]
        return pa.StructArray.from_arrays(columns, names=names)

    return measure(F.col(text) if isinstance(text, str) else text)
