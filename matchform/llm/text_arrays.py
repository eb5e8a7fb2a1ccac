"""Texts of an Arrow batch as flat numpy arrays: words, characters and their hashes.

All functions work on one slice of a batch at a time, so that memory follows the slice (or the
longest single text), never the partition. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Odd multiplier of the polynomial word hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

#: Byte classes: white space between words is the space and the ASCII controls 9 to 13.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Everything that is neither an ASCII letter or digit nor part of a longer UTF-8 character.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: ASCII upper case folded to lower case.
FOLD_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class Words(NamedTuple):
    """Words of a slice in reading order.

    ``first`` has one entry more than there are texts: text i owns words ``first[i]:first[i + 1]``.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``max_bytes`` of text, or of one longer text."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), len(texts))
        yield texts.slice(at, end - at)
        at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset where each text starts (and the last ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, ends - ends[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_KNOWN_POWERS: dict[int, np.ndarray] = {}


def _powers(size: int, base: int) -> np.ndarray:
    """The first ``size`` powers or more, modulo 2**64; the longest list asked for so far is kept."""
    if len(_KNOWN_POWERS.get(base, ())) < size:
        _KNOWN_POWERS[base] = np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(size - 1, base, np.uint64))])
    return _KNOWN_POWERS[base]


def words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = None) -> Words:
    """Runs of bytes outside ``breaks``, each with a 64-bit hash of its (folded) bytes."""
    data, offsets = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    edge = inside[1:] != inside[:-1]
    # a text boundary also ends a word, even without white space around it
    joined = offsets[1:-1]
    joined = joined[inside[joined] & inside[joined + 1]]
    start, end = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
    if len(joined):
        joined = np.unique(joined)
        start, end = np.sort(np.concatenate([start, joined])), np.sort(np.concatenate([end, joined]))
    size = max(SLICE_BYTES, len(data)) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(size, _BASE)[: len(data)], out=total[1:])
    hashed = mix((total[end] - total[start]) * _powers(size, _INVERSE)[start])
    first = np.searchsorted(start, offsets)
    return Words(np.repeat(np.arange(len(texts)), np.diff(first)), start, end, hashed, first)


def ngrams(values: np.ndarray, n: int, skip: int = 0) -> np.ndarray:
    """Hash of each run of ``n`` values; ``skip`` leaves out that many between the first and the second.

    Entry i starts at value i. The caller drops entries that reach into the next text.
    """
    span = n + skip
    size = max(0, len(values) - span + 1)
    out = np.full(size, np.uint64(n + 31 * skip), np.uint64)
    for k in range(n):
        at = k + (skip if k else 0)
        out = (out + values[at : at + size]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def per_text(first: np.ndarray, n: int) -> np.ndarray:
    """How many ``n``-grams each text has."""
    return np.maximum(0, np.diff(first) - n + 1)


def inside_text(row: np.ndarray, span: int) -> np.ndarray:
    """Whether the run of ``span`` words that starts at each word stays within one text."""
    size = max(0, len(row) - span + 1)
    return row[:size] == row[span - 1 : span - 1 + size]


def segment_sum(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum of ``values`` per text, 0 for texts without any."""
    return np.bincount(row, weights=values, minlength=rows)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts end to end, and the offset where each text starts (and the last ends)."""
    data, offsets = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    return codes, starts[offsets]
