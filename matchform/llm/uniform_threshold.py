"""Exact top-k search over score lists that are kept apart, with one cutoff for all lists.

A vector's score is the sum of its scores in several slices of the dimensions, and each slice has a
score list of its own. First every list hands in its highest entries; their full scores give a
cutoff that the k best are sure to reach. A row that reaches it has at least an equal share of it in
one of the lists, so every list then hands in only the entries from that share on. In the end the
rows named by any list are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import materialize

from .vector_blocks import block_count, block_of, dealt, in_every_block, inner, matrix, meetings, whole_vectors

LISTS = 2


def _sliced(rows: DataFrame, lists: int) -> DataFrame:
    """One row for each slice of a vector's dimensions."""
    start = F.floor(F.col("size") * F.col("list") / lists).cast("int")
    end = F.floor(F.col("size") * (F.col("list") + 1) / lists).cast("int")
    apart = rows.withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))))
    return apart.withColumn("vector", F.slice("vector", start + 1, end - start))


def _entries(items: DataFrame, queries: DataFrame, keys: list[str], pick) -> DataFrame:
    """(query, size, block, items, scores): what ``pick(block, queries)`` takes from each block for each query.

    ``pick`` gives (query number, rows, scores).
    """
    kept = ["size", "block"]

    def run(batches):
        for block, asked in meetings(batches, keys):
            found = [(q, rows, scores) for q, rows, scores in pick(block, asked) if len(rows)]
            if not found:
                continue
            number, rows, scores = zip(*found)
            part = asked.take(pa.array(number, pa.int64()))
            ends = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), *(part.column(k) for k in kept),
                    pa.ListArray.from_arrays(ends, pa.array(block.id[np.concatenate(rows)])),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(scores).astype(np.int64))),
                ],
                names=["query", *kept, "items", "scores"],
            )

    return dealt(items, queries, keys).mapInArrow(
        run, "query long, size int, block int, items array<long>, scores array<long>"
    )


def _highest(count: int):
    """The ``count`` highest entries of each list, the query itself left out."""

    def pick(block, asked):
        scores = inner(matrix(asked), block.matrix)
        for q, (own, row) in enumerate(zip(asked.column("id").to_pylist(), scores)):
            rows = np.argpartition(-row, count)[: count + 1] if len(row) > count + 1 else np.arange(len(row))
            rows = rows[block.id[rows] != own]
            rows = rows[np.argsort(-row[rows], kind="stable")[:count]]
            yield q, rows, row[rows]

    return pick


def _from_share(lists: int):
    """All entries with at least an equal share of the query's cutoff; all there are without a cutoff."""

    def pick(block, asked):
        scores = inner(matrix(asked), block.matrix)
        cutoff = asked.column("cutoff").to_numpy(zero_copy_only=False)
        for q, (own, row) in enumerate(zip(asked.column("id").to_pylist(), scores)):
            rows = np.flatnonzero((row * lists >= cutoff[q]) & (block.id != own))
            yield q, rows, row[rows]

    return pick


def _in_full(block, asked):
    """The scores of the rows that each query names, from its cutoff on."""
    order = np.argsort(block.id)
    cutoff = asked.column("cutoff").to_numpy(zero_copy_only=False)
    wanted = asked.column("wanted")
    for q, vector in enumerate(matrix(asked)):
        rows = order[np.searchsorted(block.id, wanted[q].values.to_numpy(), sorter=order)]
        scores = inner(vector[None], block.matrix[rows])[0]
        yield q, rows[scores >= cutoff[q]], scores[scores >= cutoff[q]]


def top_k(
    vectors: DataFrame, queries: str, k: int = 5, key: str = "vec_id", vector: str = "embedding", lists: int = LISTS
) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` highest inner products of each query with all other rows.

    ``queries`` is a condition on the columns of ``vectors`` that names the query rows. Components become
    ``floor(256 * x)``. Equal scores rank by the smaller key. A query with fewer than ``k`` other rows
    gets them all. Vectors that are NULL or empty or hold a NULL or non-finite component take no part;
    vectors of different lengths are not compared; of rows with one key, the smallest vector counts.
    """
    whole = materialize(whole_vectors(vectors, key, vector))
    blocks = block_count(whole.count(), whole.sparkSession.sparkContext.defaultParallelism)
    items = whole.withColumn("block", block_of("id", blocks))
    named = vectors.where(queries).select(F.col(f"`{key}`").cast("long").alias("id")).distinct()
    asking = whole.join(named, "id", "left_semi")
    by_list, by_block = ["size", "list", "block"], ["size", "block"]
    no_cutoff = F.lit(float("-inf"))

    def in_full(found: DataFrame, cutoff: DataFrame | None = None) -> DataFrame:
        """(query, item, score) of the rows found in any list, as far as they reach the cutoff."""
        wanted = found.groupBy(F.col("query").alias("id"), "block").agg(
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("wanted")
        )
        asked = asking.join(wanted, "id")
        asked = asked.withColumn("cutoff", no_cutoff) if cutoff is None else asked.join(cutoff, "id")
        one = _entries(items, asked, by_block, _in_full).select("query", F.explode(F.arrays_zip("items", "scores")).alias("one"))
        return one.select("query", F.col("one.items").alias("item"), F.col("one.scores").alias("score"))

    # 1. the highest entries of each list; the k-th best full score among them is the cutoff
    lists_of_items, lists_of_queries = _sliced(items, lists), _sliced(asking, lists)
    high = in_full(_entries(lists_of_items, in_every_block(lists_of_queries, blocks), by_list, _highest(k)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "item")
    best = high.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    last = F.max(F.when(F.col("rank") == k, F.col("score"))).cast("double")
    cutoff = materialize(best.groupBy(F.col("query").alias("id")).agg(F.coalesce(last, no_cutoff).alias("cutoff")))

    # 2. every entry that has an equal share of the cutoff; 3. their full scores
    asked = in_every_block(lists_of_queries.join(cutoff, "id"), blocks)
    enough = in_full(_entries(lists_of_items, asked, by_list, _from_share(lists)), cutoff)
    return enough.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("item").alias(key), "score"
    )
