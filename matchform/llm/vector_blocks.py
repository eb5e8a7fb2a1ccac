"""A set of query vectors against all vectors of a table, block by block.

The table is cut into blocks of bounded size. Each block stays in one task, which holds it as a
matrix while the queries stream past, so memory follows the block and never the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most and fewest rows of a block; between them, blocks are as many as the cluster has cores.
BLOCK_ROWS, SMALL_BLOCK_ROWS = 65_536, 4_096
#: Scores held at once while a block meets its queries.
_CELLS = 4 << 20


class Block(NamedTuple):
    """Rows of one block: keys, hashed labels (if any) and the vectors as a matrix of whole numbers."""

    id: np.ndarray
    label: np.ndarray
    matrix: np.ndarray


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str | None = None, scale: int = 256) -> DataFrame:
    """(id, label, size, vector) with every component turned into ``floor(scale * x)``.

    Leaves out rows with a NULL key or label, and vectors that are NULL or empty or hold a NULL or a
    non-finite component. Of rows with one key, the one with the smallest vector stays.
    """
    x = F.col(f"`{vector}`").cast("array<double>")
    rows = vectors.select(
        F.col(f"`{key}`").cast("long").alias("id"),
        (F.xxhash64(F.col(f"`{label}`")) if label else F.lit(0)).cast("long").alias("label"),
        x.alias("vector"),
        *([F.col(f"`{label}`").isNotNull().alias("known")] if label else [F.lit(True).alias("known")]),
    )
    usable = ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("known") & (F.size("vector") > 0) & usable)
    one = rows.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row"))
    numbers = F.transform("row.vector", lambda v: F.floor(v * scale).cast("double"))
    return one.select("id", "row.label", F.size("row.vector").alias("size"), numbers.alias("vector"))


def block_count(rows: int, parallelism: int) -> int:
    return max(1, -(-rows // BLOCK_ROWS), min(parallelism, -(-rows // SMALL_BLOCK_ROWS)))


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def in_every_block(queries: DataFrame, blocks: int) -> DataFrame:
    return queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def dealt(items: DataFrame, queries: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both sides, block by block, the table's own rows before the queries."""
    both = items.withColumn("asks", F.lit(0)).unionByName(queries.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    return both.repartition(*keys).sortWithinPartitions(*keys, "asks", "id")


def matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors = rows.column("vector")
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def meetings(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[Block, pa.RecordBatch]]:
    """Each block with some of its queries, few enough for their scores to fit in memory."""
    last, held, block = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in (*keys, "asks")]
        change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            *now, asks = (c[start] for c in columns)
            if now != last:
                last, held, block = now, [], None
            part = batch.slice(start, end - start)
            if not asks:
                held.append(part)
                continue
            if held:
                rows = pa.Table.from_batches(held)
                block, held = Block(rows.column("id").to_numpy(), rows.column("label").to_numpy(), matrix(rows)), []
            if block is not None:
                step = max(1, _CELLS // len(block.id))
                yield from ((block, part.slice(at, step)) for at in range(0, part.num_rows, step))


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices of whole numbers, without rounding below 2**63."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T
