"""Token ids of texts from a bounded per-process table of already encoded chunks.

Most words repeat, so each distinct chunk is encoded once and every text is put together from the
stored ids with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def take_runs(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``flat[start[0]:start[0] + length[0]]``, then the next run, and so on, end to end."""
    before = np.cumsum(length) - length
    return flat[np.repeat(start - before, length) + np.arange(int(length.sum()))]


class ChunkTable:
    """Ids of chunks of text.

    ``encode_many`` takes distinct chunks and returns their ids end to end and how many each has.
    Once the table holds over ``max_chunks``, only the ``keep`` most used ones stay.
    """

    def __init__(
        self,
        encode_many: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        max_chunks: int = 250_000,
        keep: int = 100_000,
    ):
        self.encode_many, self.max_chunks, self.keep = encode_many, max_chunks, keep
        self.row: dict[str, int] = {}
        self.flat = np.zeros(0, np.int32)
        self.length, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _shrink(self) -> None:
        kept = np.zeros(len(self.uses), bool)
        kept[np.argpartition(-self.uses, self.keep)[: self.keep]] = True
        start = np.cumsum(self.length) - self.length
        chunks = [chunk for chunk, row in self.row.items() if kept[row]]  # in the order of their rows
        self.flat = take_runs(self.flat, start[kept], self.length[kept])
        self.length, self.uses = self.length[kept], self.uses[kept] // 2
        self.row = dict(zip(chunks, range(len(chunks))))

    def encode_all(self, chunks: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (given as lists of chunks) end to end, and where each text starts (and the last ends)."""
        if len(self.row) > self.max_chunks:
            self._shrink()
        if new := list(set().union(*chunks).difference(self.row)):
            ids, length = self.encode_many(new)
            self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
            self.flat = np.concatenate([self.flat, np.asarray(ids, np.int32)])
            self.length = np.concatenate([self.length, length])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        rows = [np.fromiter(map(self.row.__getitem__, c), np.int64, len(c)) for c in chunks]
        rows = np.concatenate([np.zeros(0, np.int64), *rows])
        self.uses += np.bincount(rows, minlength=len(self.uses))
        length = self.length[rows]
        ends = np.concatenate([[0], np.cumsum(length)])
        start = np.cumsum(self.length) - self.length
        return take_runs(self.flat, start[rows], length), ends[np.cumsum([0, *map(len, chunks)])]
