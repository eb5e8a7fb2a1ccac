"""Aligning the tokens of two tokenizers over the bytes that they stand for.

Both token sequences of a text cover the same bytes. As matrices of tokens by bytes, A times B
transposed holds every pair of tokens that overlap, and by how many bytes. Where tokens of both end
together, a group ends; the matrices of tokens by groups give the pairs that share a group.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import work_dir

from .packing import END_OF_TEXT, ByteEncoder
from .sparse import Rows, incidence, product, product_size, transposed
from .text_arrays import slices

#: A character that is a token of its own before a space.
_LEAD = "~"


class Tokens(NamedTuple):
    """Tokens of several texts end to end; text i owns ``first[i]:first[i + 1]``. ``end`` counts bytes over all texts."""

    id: np.ndarray
    end: np.ndarray
    first: np.ndarray


class Alignment(NamedTuple):
    """Two token sequences of the same texts; ``a_group`` and ``b_group`` number the groups over all texts."""

    a: Tokens
    b: Tokens
    a_group: np.ndarray
    b_group: np.ndarray

    def overlaps(self) -> Rows:
        """A tokens by B tokens: how many bytes each pair shares."""
        size = int(self.a.end[-1]) if len(self.a.end) else 0
        a, b = (incidence(np.concatenate([[0], t.end]), np.arange(size, dtype=np.int32), size) for t in (self.a, self.b))
        return product(a, transposed(b))

    def _groups(self) -> tuple[Rows, Rows]:
        count = int(self.a_group[-1]) + 1 if len(self.a_group) else 0
        a, b = (incidence(np.arange(len(g) + 1), g, count) for g in (self.a_group, self.b_group))
        return a, transposed(b)

    def shared_groups(self) -> Rows:
        """A tokens by B tokens: 1 where both lie in one group. Grows with the square of the longest group."""
        return product(*self._groups())

    def shared_group_links(self) -> np.ndarray:
        """Number of B tokens that share a group with each A token."""
        return product_size(*self._groups())


class Tokenizers:
    """A byte-level rank file (A) and a SentencePiece model (B), read side by side."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = ByteEncoder(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.b.get_piece_size()
        pieces = self.b.id_to_piece(list(range(size)))
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.b_size = np.array([len(p) for p in self.b_bytes])
        # Texts of ids and what follows them: inside a group, and at its end.
        self.written = [f"{i}{end}" for size_, ends in ((len(self.a.size), ",|"), (size, ",;")) for end in ends for i in range(size_)]

    def align(self, texts: list[str | None]) -> Alignment:
        """Tokens of all texts. A text has none if it is NULL or empty, or if either side's bytes differ from space + text."""
        some = [i for i, t in enumerate(texts) if t]
        a = self.a.encode([f"{_LEAD} {texts[i].replace(END_OF_TEXT, '')}" for i in some])
        a = [
            np.array(self.a.bpe.encode_ordinary(" " + texts[i])) if END_OF_TEXT in texts[i] else ids[1:]
            for i, ids in zip(some, a)
        ]
        b = [np.array(ids, np.int64) for ids in self.b.encode([texts[i] for i in some], num_threads=1)]
        none = np.zeros(0, np.int64)
        kept_a, kept_b = [none] * len(texts), [none] * len(texts)
        for i, of_a, of_b in zip(some, a, b):
            wanted = (" " + texts[i]).encode()
            # byte-level tokens always give back the text; pieces do unless it holds their mark for a space
            if b"".join(map(self.b_bytes.__getitem__, of_b.tolist())) == wanted and self.a.size[of_a].sum() == len(wanted):
                kept_a[i], kept_b[i] = of_a, of_b
        return _grouped(_joined(kept_a, self.a.size), _joined(kept_b, self.b_size))

    def group_digests(self, found: Alignment) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; an empty string for a text without tokens."""
        a, b, a_group, b_group = found
        a_last, b_last = (np.diff(g, append=-1) != 0 for g in (a_group, b_group))
        a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(g))]) for g in (a_group, b_group))
        codes = np.empty(len(a.id) + len(b.id), np.int64)
        codes[np.arange(len(a.id)) + b_before[a_group]] = a.id + a_last * len(self.a.size)
        codes[np.arange(len(b.id)) + a_before[b_group + 1]] = (
            b.id + 2 * len(self.a.size) + b_last * len(self.b_size)
        )
        first = (a.first + b.first).tolist()
        return [
            hashlib.sha256("".join(map(self.written.__getitem__, codes[s:e].tolist()))[:-1].encode()).hexdigest() if s < e else ""
            for s, e in zip(first, first[1:])
        ]


def _joined(ids: list[np.ndarray], size: np.ndarray) -> Tokens:
    flat = np.concatenate([np.zeros(0, np.int64), *ids])
    return Tokens(flat, np.cumsum(size[flat]), np.cumsum([0, *map(len, ids)]))


def _grouped(a: Tokens, b: Tokens) -> Alignment:
    ends = np.zeros((a.end[-1] if len(a.end) else 0) + 1, np.int8)
    ends[a.end] += 1
    ends[b.end] += 1
    both = [ends[t.end] == 2 for t in (a, b)]
    return Alignment(a, b, *(np.cumsum(last) - last for last in both))


@cache
def _tokenizers(ranks: str, model: str) -> Tokenizers:
    read = []
    for name in (ranks, model):
        with open(SparkFiles.get(name), "rb") as file:
            read.append(file.read())
    return Tokenizers(*read)


def _sent(docs: DataFrame, *paths: str) -> list[str]:
    """Names under which tasks find the files."""
    for path in paths:
        docs.sparkSession.sparkContext.addFile(path)
    return [os.path.basename(path) for path in paths]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int32()))


def _from_zero(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Numbers that run over all texts, counted anew in each."""
    size = np.diff(first)
    return numbers - np.repeat(numbers[first[:-1][size > 0]], size[size > 0])


def aligned_tokens(docs: DataFrame, ranks_path: str, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Both token sequences of every text, their links and their groups.

    Columns: the key; ``a_ids`` and ``b_ids``; ``links``, as (a, b, bytes) with positions in the two
    lists and the number of bytes they share, in order; ``a_groups`` and ``b_groups``, the group number
    of every token. A text that is NULL or empty, or that the pieces cannot give back byte by byte, has
    empty lists.
    """
    names = _sent(docs, ranks_path, model_path)
    kind = docs.select(key).schema[0].dataType.simpleString()

    def run(batches):
        tools = _tokenizers(*names)
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                found = tools.align(part.to_pylist())
                a, b = found.a, found.b
                links = found.overlaps()
                owner = np.searchsorted(a.first, np.arange(len(a.id)), "right") - 1
                first = links.first[a.first]
                of_text = owner[links.row]
                pairs = pa.StructArray.from_arrays(
                    [
                        pa.array(links.row - a.first[of_text], pa.int32()),
                        pa.array(links.column - b.first[of_text], pa.int32()),
                        pa.array(links.value, pa.int32()),
                    ],
                    names=["a", "b", "bytes"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(part)),
                        _lists(a.id, a.first),
                        _lists(b.id, b.first),
                        pa.ListArray.from_arrays(pa.array(first, pa.int32()), pairs),
                        _lists(_from_zero(found.a_group, a.first), a.first),
                        _lists(_from_zero(found.b_group, b.first), b.first),
                    ],
                    names=[key, "a_ids", "b_ids", "links", "a_groups", "b_groups"],
                )
                at += len(part)

    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(
        run,
        f"`{key}` {kind}, a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int, bytes: int>>,"
        " a_groups array<int>, b_groups array<int>",
    )


_MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string"


def link_statistics(docs: DataFrame, ranks_path: str, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of every text line up, judged by how often the same ids are linked in all texts.

    Columns: the key; ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (tokens that overlap),
    ``n_group_links`` (tokens that share a group), ``groups_sha256`` (digest of the groups written
    ``a1,a2|b1;a3|b2,b3``, an empty string for a text without tokens); ``n_best``, links to the A id
    that the B id is linked with most often (ties included); ``count_sum``, the sum of the links' counts.

    Each slice of texts is tokenized once and written with a table of its distinct id pairs. Only
    those tables are added up, and each gets its totals back.
    """
    names = _sent(docs, ranks_path, model_path)
    kind = docs.select(key).schema[0].dataType.simpleString()

    def run(batches):
        tools, number = _tokenizers(*names), TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                found = tools.align(part.to_pylist())
                links = found.overlaps()
                first = links.first[found.a.first]
                code = found.a.id[links.row] << 32 | found.b.id[links.column]
                known = np.unique(code)
                # the same pair in one text is kept once, with how often it comes
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                place = np.sort(owner * len(known) + np.searchsorted(known, code))
                new = np.flatnonzero(np.diff(place, prepend=-1))
                times = np.diff(new, append=len(place))
                owner, pair = np.divmod(place[new], max(1, len(known)))
                cut = np.searchsorted(owner, np.arange(len(part) + 1)).tolist()
                last = np.concatenate([[0], np.cumsum(np.diff(found.a_group, append=-1) != 0)])[found.a.first]
                wide = np.concatenate([[0], np.cumsum(found.shared_group_links())])[found.a.first]
                total = pa.StructArray.from_arrays(
                    [
                        pa.array(known >> 32, pa.int32()), pa.array(known & 0xFFFFFFFF, pa.int32()),
                        pa.array(np.bincount(pair, times, len(known)).astype(np.int64)),
                    ],
                    names=["a", "b", "links"],
                )
                columns = [
                    *(pa.array(np.diff(c), pa.int64()) for c in (found.a.first, found.b.first, last, first, wide)),
                    pa.array(tools.group_digests(found), pa.string()),
                    pa.array([number] * len(part), pa.int64()),
                    *(
                        pa.array([values[s:e].tobytes() for s, e in zip(cut, cut[1:])], pa.binary())
                        for values in (pair.astype(np.int32), times.astype(np.int32))
                    ),
                ]
                # one more row carries the slice's table of pairs
                nothing = [pa.nulls(1, c.type) for c in (batch.column(0), *columns)]
                nothing[7] = pa.array([number], pa.int64())
                held = pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), total)
                rows = [batch.column(0).slice(at, len(part)), *columns]
                labels = ["key", *(c.split()[0] for c in _MEASURES.split(", ")), "slice", "pairs", "times", "table"]
                yield pa.RecordBatch.from_arrays([*rows, pa.nulls(len(part), held.type)], names=labels)
                yield pa.RecordBatch.from_arrays([*nothing, held], names=labels)
                at, number = at + len(part), number + 1

    path = f"{work_dir(docs.sparkSession, 'alignment')}/rows"
    docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(
        run,
        f"key {kind}, {_MEASURES}, slice long, pairs binary, times binary, table array<struct<a: int, b: int, links: long>>",
    ).write.option("compression", "zstd").parquet(path)
    texts, tables = (docs.sparkSession.read.parquet(path).where(f"table IS {what}") for what in ("NULL", "NOT NULL"))
    tables = tables.select("slice", F.posexplode("table").alias("at", "pair"))
    tables = tables.select("slice", "at", "pair.*")
    counts = tables.groupBy("a", "b").agg(F.sum("links").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = tables.join(known, ["a", "b"]).select("slice", "at", "count", "best")

    def add_up(texts: pa.Table, table: pa.Table) -> pa.Table:
        count, best = np.zeros(table.num_rows, np.int64), np.zeros(table.num_rows, np.int64)
        at = table.column("at").to_numpy()
        count[at], best[at] = table.column("count").to_numpy(), table.column("best").to_numpy()
        pairs = texts.column("pairs").to_pylist()
        pair, times = (np.frombuffer(b"".join(c), np.int32) for c in (pairs, texts.column("times").to_pylist()))
        ends = np.cumsum([0, *(len(p) // 4 for p in pairs)])
        sums = [np.concatenate([[0], np.cumsum(values[pair] * times)])[ends] for values in (best, count)]
        out = texts.drop_columns(["slice", "pairs", "times"])
        for name, total in zip(("n_best", "count_sum"), sums):
            out = out.append_column(name, pa.array(np.diff(total), pa.int64()))
        return out

    return (
        texts.drop("table").groupBy("slice").cogroup(answers.groupBy("slice"))
        .applyInArrow(add_up, f"key {kind}, {_MEASURES}, n_best long, count_sum long")
        .withColumnRenamed("key", key)
    )
