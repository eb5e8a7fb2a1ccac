"""Packing token sequences into training windows of several lengths.

Each document's tokens are cut into full windows of the longest tier, and the rest is routed to the
shortest tier that holds it. Two rests of one tier never share a window, so each opens its own, and
the gap behind it is filled from the shorter tiers, with a cut where nothing fits as it is. Every
window but the last of a task is therefore exactly full.
"""

from __future__ import annotations

import base64
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunk_tables import ChunkTable
from .text_arrays import slices

TIERS = (1024, 512, 256, 128)
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ByteEncoder:
    """Byte-level BPE ids of whole texts from a rank file. The end-of-text mark, where a text holds it, is one id."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)}
        )
        self.size = np.zeros(len(table), np.int64)
        self.size[list(table.values())] = [len(token) for token in table]
        self.table = ChunkTable(self._encode_words)

    def _encode_words(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All chunks in one call; the bytes that the ids stand for tell where each chunk ends."""
        chunks = [chunk if chunk[0] == "\n" else " " + chunk for chunk in chunks]
        ids = np.array(self.bpe.encode_ordinary("".join(chunks)), np.int64)
        ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        last = np.searchsorted(np.cumsum(self.size[ids]), ends) + 1
        return ids, np.diff(last, prepend=0)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.

        A single space or line feed between two other characters always starts a new token, so texts
        are cut there and every distinct part is encoded once. Texts with other white space are
        encoded whole.
        """
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(texts)
        plain, chunks = [], []
        for i, text in enumerate(texts):
            if END_OF_TEXT in text or " ".join(text.split()) != text.replace("\n", " "):
                out[i] = np.array(self.bpe.encode(text, allowed_special="all"), np.int32)
            elif text:
                plain.append(i)
                # a line feed goes first, so that every part begins with white space
                chunks.append(("\n" + text.replace("\n", " \n")).split(" "))
        ids, first = self.table.encode_all(chunks)
        for i, a, b in zip(plain, first.tolist(), first[1:].tolist()):
            out[i] = ids[a + 1 : b]
        return out


@cache
def _encoder(name: str) -> ByteEncoder:
    with open(SparkFiles.get(name), "rb") as file:
        return ByteEncoder(file.read())


class _Packer:
    """Windows of one task: takes documents, gives back finished windows as lists of pieces.

    A piece is (document, start, ids, tokens of the document).
    """

    def __init__(self) -> None:
        # By tier: (length, order of arrival, piece), shortest first.
        self.waiting: dict[int, list] = {tier: [] for tier in TIERS}
        self.arrivals = 0

    def _route(self, piece: tuple) -> None:
        tier = min(t for t in TIERS if t >= len(piece[2]))
        self.arrivals += 1
        insort(self.waiting[tier], (len(piece[2]), self.arrivals, piece), key=lambda w: w[:2])

    def add(self, doc, ids: np.ndarray) -> Iterator[list]:
        """Queue a document's rest and return its full windows."""
        full = len(ids) - len(ids) % TIERS[0]
        for start in range(0, full, TIERS[0]):
            yield [(doc, start, ids[start : start + TIERS[0]], len(ids))]
        if full < len(ids):
            self._route((doc, full, ids[full:], len(ids)))

    def _filler(self, gap: int, below: int) -> tuple | None:
        """The longest waiting piece of the shorter tiers that fits, or the start of one that does not."""
        tiers = [t for t in TIERS if t <= below and self.waiting[t]]
        for tier in tiers:
            at = bisect_right(self.waiting[tier], gap, key=lambda w: w[0])
            if at:
                return self.waiting[tier].pop(at - 1)[2]
        if tiers:
            doc, start, ids, total = self.waiting[tiers[-1]].pop(0)[2]
            self._route((doc, start + gap, ids[gap:], total))
            return doc, start, ids[:gap], total
        return None

    def windows(self, last: bool = False) -> Iterator[tuple[int, list]]:
        """(tier, pieces) of every window that can be filled; with ``last`` also of those that cannot."""
        for tier in TIERS:
            while self.waiting[tier]:
                length, _, piece = self.waiting[tier].pop()
                window = [piece]
                while length < tier and (more := self._filler(tier - length, tier)):
                    window.append(more)
                    length += len(more[2])
                if length < tier and not last:
                    for piece in window:
                        self._route(piece)
                    return
                yield tier, window


def pack(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", end_id: int = 0, step_tokens: int = 65_536,
    by: str | None = None,
) -> DataFrame:
    """One row per piece of a document: which window it lies in, where, and its ids.

    Columns: the key; ``start`` in the document's tokens; ``length``; ``ids`` as little-endian
    unsigned 32-bit numbers; ``doc_tokens``; ``sequence_id``; ``offset`` in the window;
    ``context_size``, the window's tier; ``step_id``. Windows of one step share a tier and hold
    ``step_tokens`` tokens together, so that all steps cost the same. A document is its text's ids
    and then ``end_id``; NULL counts as empty text. Window and step numbers are unique across tasks
    and repeat as long as the input's partitions do. Documents that differ in the column ``by`` never
    share a window.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(ranks_path)
    name = ranks_path.rstrip("/").rsplit("/", 1)[-1]
    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long,"
        " context_size int, step_id long"
    )

    def run(batches):
        encoder, packers = _encoder(name), defaultdict(_Packer)
        base = TaskContext.get().partitionId() << 33
        made = 0
        steps: dict[int, int] = {}  # tier: windows so far
        columns = None

        def rows(windows):
            nonlocal made
            out = []
            for tier, pieces in windows:
                count = steps[tier] = steps.get(tier, 0) + 1
                step = base + (count - 1) // max(1, step_tokens // tier) * len(TIERS) + TIERS.index(tier)
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, base + made, offset, tier, step))
                    offset += len(ids)
                made += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), columns)], schema=columns)

        for batch in batches:
            columns = columns or pa.schema(
                [
                    (key, batch.schema[0].type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("context_size", pa.int32()), ("step_id", pa.int64()),
                ]
            )
            at = 0
            for part in slices(batch.column(1)):
                encoded = encoder.encode([t or "" for t in part.to_pylist()])
                keys = batch.column(0).slice(at, len(part)).to_pylist()
                groups = batch.column(2).slice(at, len(part)).to_pylist()
                full = []
                for doc, ids, group in zip(keys, encoded, groups):
                    full += ((TIERS[0], w) for w in packers[group].add(doc, np.append(ids, np.int32(end_id))))
                yield from rows([*full, *(w for packer in packers.values() for w in packer.windows())])
                at += len(part)
        yield from rows(w for packer in packers.values() for w in packer.windows(last=True))

    group = F.col(by) if by else F.lit(None).cast("string")
    return docs.select(F.col(key), F.col(text), group.alias("by")).mapInArrow(run, schema)
