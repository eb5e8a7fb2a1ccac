"""Small sparse matrices in compressed row form, and their product row by row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from .chunk_tables import take_runs


class Rows(NamedTuple):
    """A sparse matrix: row i has ``value[first[i]:first[i + 1]]`` in the columns ``column[first[i]:first[i + 1]]``."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int

    @property
    def row(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))


def incidence(first: np.ndarray, column: np.ndarray, width: int) -> Rows:
    """A matrix that holds 1 wherever a row touches a column."""
    return Rows(first, column, np.ones(len(column), np.int32), width)


def transposed(matrix: Rows) -> Rows:
    row, value = matrix.row, matrix.value
    if (matrix.column[1:] < matrix.column[:-1]).any():
        order = np.argsort(matrix.column, kind="stable")
        row, value = row[order], value[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(matrix.column, minlength=matrix.width))])
    return Rows(first, row, value, len(matrix.first) - 1)


def product(left: Rows, right: Rows) -> Rows:
    """``left`` times ``right`` by Gustavson's method.

    Each entry (i, k) of ``left`` calls up row k of ``right``; what these rows hold in one column adds
    up to one entry of row i. Memory follows ``product_size``.
    """
    called = np.diff(right.first)[left.column]
    if (called == 1).all():  # nothing to repeat
        at = right.first[left.column]
        row, column, value = left.row, right.column[at], right.value[at] * left.value
    else:
        row = np.repeat(left.row, called)
        column = take_runs(right.column, right.first[left.column], called)
        value = take_runs(right.value, right.first[left.column], called) * np.repeat(left.value, called)
    place = row * np.int64(right.width) + column
    if (place[1:] < place[:-1]).any():
        order = np.argsort(place, kind="stable")
        place, value = place[order], value[order]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    row, column = np.divmod(place[new], max(1, right.width))
    first = np.searchsorted(row, np.arange(len(left.first)))
    return Rows(first, column, np.add.reduceat(value, new) if len(new) else value, right.width)


def product_size(left: Rows, right: Rows) -> np.ndarray:
    """How many entries of ``right`` each row of ``left`` calls up, found without building the product."""
    called = np.concatenate([[0], np.cumsum(np.diff(right.first)[left.column])])
    return called[left.first[1:]] - called[left.first[:-1]]
