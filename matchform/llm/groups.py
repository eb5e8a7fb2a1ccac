"""Comparing the members of groups pair by pair, whatever their size, and joining links into components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize

BLOCK_ROWS = 512


def in_blocks(df: DataFrame, keys: list[str], member: str, size: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal groups out so that any two members meet in one block pair of at most about ``2 * block_rows`` rows.

    ``size`` is a column with the number of members of the row's group. A group is cut into blocks by
    a hash of the member, and each row goes once to every pair its block belongs to: small groups stay
    as they are, a group of n rows is copied n / ``block_rows`` times, over as many tasks. Adds
    ``left_block``, ``right_block`` and the row's own ``block``, and sorts each partition by group.
    """
    blocks = F.ceil(F.col(size) / block_rows).cast("int")
    placed = (
        df.withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("left_block", F.least("block", "_other"))
        .withColumn("right_block", F.greatest("block", "_other"))
        .drop("_blocks", "_other")
    )
    order = [*keys, "left_block", "right_block"]
    return placed.repartition(*order).sortWithinPartitions(*order, member)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The consecutive rows of each group, from batches sorted by group."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        change = np.zeros(table.num_rows, bool)
        for k, c in enumerate(columns):
            change[1:] |= c[1:] != c[:-1]
            change[0] |= last is not None and last[k] != c[0]
        last = [c[-1] for c in columns]
        start = 0
        for end in np.flatnonzero(change).tolist():
            yield pa.concat_tables([*held, table.slice(start, end - start)]).combine_chunks()
            held, start = [], end
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held).combine_chunks()


class Forest:
    """Labels of the rows of one group while links come in; keeps one edge for each link that joined two parts."""

    def __init__(self, rows: int):
        self.label = np.arange(rows)
        self.edges: list[tuple[int, int]] = []

    def apart(self, row: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` that no chain of links ties to ``row`` yet."""
        return others[self.label[others] != self.label[row]]

    def link(self, row: int, others: np.ndarray) -> None:
        """Link ``row`` with each of ``others``."""
        others = self.apart(row, others)
        if len(others):
            parts, at = np.unique(self.label[others], return_index=True)
            self.edges += ((row, int(o)) for o in others[at])
            self.label[np.isin(self.label, parts)] = self.label[row]


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in the links (a, b), where the component is its smallest id.

    Repeats two steps until nothing changes: every id hands its larger neighbours its smallest one,
    then its smaller ones. The links halve the depth of their trees in each round, so long chains take
    few rounds. Each round's links go to the shared checkpoint folder.
    """

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("low"))

    def signature(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(edges.select("a", "b").where("a <> b").distinct())
    before = signature(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = smallest(down)
        small = down.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = materialize(small.where("a <> b").distinct())
        after = signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
