"""Hard negatives: rows of another label whose score lies in a window below a positive's score.

Scores are searched from above with a falling threshold. For each threshold a block gets an inverted
index that leaves out the last dimensions of a vector where their length alone keeps the score below
the threshold. Partial scores add up list by list, pairs that the remaining lengths can no longer
lift over the threshold drop out, and the threshold falls until every window is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import materialize

from .vector_blocks import Block, block_count, block_of, dealt, in_every_block, inner, matrix, meetings, whole_vectors

_KEYS = ["size", "block"]
#: Dimensions that share a posting list, and how far the threshold falls each time.
LIST_DIMENSIONS, FALL = 8, 0.7


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector from every posting list on, and 0 after the last one."""
    squares = np.add.reduceat(vectors.astype(float) ** 2, np.arange(0, vectors.shape[1], LIST_DIMENSIONS), axis=1)
    left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1))[:, ::-1]
    return np.pad(left, ((0, 0), (0, 1)))


class ThresholdIndex:
    """Inverted index over the rows of a block, for one threshold at a time."""

    def __init__(self, block: np.ndarray):
        self.block, self.tail = block, _tails(block)

    def reaching(self, anchors: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of all pairs whose score reaches the anchor's threshold, anchors in order."""
        tail = _tails(anchors)
        slack = 1e-9 * tail[:, :1]  # for the rounding of lengths
        lowest, longest = threshold.min(), tail[:, 0].max()
        # Rows of each posting list: further dimensions of a row are too short to matter.
        indexed = (self.tail[:, :-1] * longest * (1 + 1e-9) >= lowest).sum(axis=1)
        rows = np.flatnonzero(indexed)
        partial = np.zeros((len(anchors), len(rows)))
        found = []
        for at in range(self.tail.shape[1]):
            left = tail[:, at : at + 1] * self.tail[rows, at] + slack * self.tail[rows, 0]
            possible = partial + left >= threshold[:, None]
            ended = indexed[rows] == at
            if ended.any():
                a, r = np.nonzero(possible & ended)
                rest = slice(at * LIST_DIMENSIONS, None)
                more = (anchors[a, rest] * self.block[rows[r], rest]).sum(axis=1)
                found.append((a, rows[r], partial[a, r] + more))
            going = possible.any(axis=0) & ~ended
            rows, partial = rows[going], partial[:, going]
            if not len(rows):
                break
            dims = slice(at * LIST_DIMENSIONS, (at + 1) * LIST_DIMENSIONS)
            partial = partial + inner(anchors[:, dims], self.block[rows, dims])
        if not found:
            none = np.zeros(0, np.int64)
            return none, none, none
        anchor, row, score = (np.concatenate(c) for c in zip(*found))
        keep = score >= threshold[anchor]
        order = np.argsort(anchor[keep], kind="stable")
        return anchor[keep][order], row[keep][order], score[keep][order].astype(np.int64)


def _fill(block: Block, index: ThresholdIndex, asked: pa.RecordBatch, same: bool, count: int):
    """(query number, window number, rows, scores): the first ``count`` rows of every window within this block."""
    anchors, own, label = matrix(asked), asked.column("id").to_numpy(), asked.column("label").to_numpy()
    windows = [[(w["low"], w["high"]) for w in ws] for ws in asked.column("windows").to_pylist()]
    floor = np.array([min(low for low, _ in ws) for ws in windows], float)
    most = np.sqrt((anchors.astype(float) ** 2).sum(axis=1)) * index.tail[:, 0].max()
    threshold = np.minimum(most, [max(high for _, high in ws) for ws in windows]) * FALL
    open_ = np.arange(len(own))
    while len(open_):
        # below a hundredth of the highest possible score nothing is gained by waiting
        threshold = np.where(threshold <= most / 100, floor, np.maximum(threshold, floor))
        anchor, row, score = index.reaching(anchors[open_], threshold[open_])
        cuts = np.searchsorted(anchor, np.arange(len(open_) + 1))
        still = []
        for n, q in enumerate(open_.tolist()):
            part = slice(cuts[n], cuts[n + 1])
            fits = ((block.label[row[part]] == label[q]) == same) & (block.id[row[part]] != own[q])
            rows, scores = row[part][fits], score[part][fits]
            order = np.lexsort((block.id[rows], -scores))
            rows, scores = rows[order], scores[order]
            inside = [np.flatnonzero((scores >= low) & (scores <= high))[:count] for low, high in windows[q]]
            if any(len(i) < count and low < threshold[q] for i, (low, _) in zip(inside, windows[q])):
                still.append(q)
                continue
            yield from ((q, w, rows[i], scores[i]) for w, i in enumerate(inside) if len(i))
        open_ = np.array(still, int)
        threshold = threshold * FALL


def _in_windows(items: DataFrame, asking: DataFrame, blocks: int, same: bool, count: int) -> DataFrame:
    """(anchor, window, item, score, rank): the first ``count`` rows in each of the anchors' windows.

    ``asking`` has ``windows``, a list of (low, high). Rows have the anchor's label if ``same``, else another one.
    """

    def run(batches):
        last = index = None
        for block, asked in meetings(batches, _KEYS):
            if block is not last:
                last, index = block, ThresholdIndex(block.matrix)
            found = list(_fill(block, index, asked, same, count))
            if found:
                query, window, rows, scores = zip(*found)
                size = [len(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked.column("id").to_numpy()[list(query)], size)),
                        pa.array(np.repeat(window, size), pa.int32()),
                        pa.array(block.id[np.concatenate(rows)]),
                        pa.array(np.concatenate(scores), pa.int64()),
                    ],
                    names=["anchor", "window", "item", "score"],
                )

    placed = items.withColumn("block", block_of("id", blocks))
    near = dealt(placed, in_every_block(asking, blocks), _KEYS).mapInArrow(run, "anchor long, window int, item long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "item")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on the columns of ``vectors`` that names the anchors. Scores are inner
    products of components turned into ``floor(256 * x)``; equal scores rank by the smaller key. An
    anchor's positives are its ``positives`` best rows of the same label. Each gets the first
    ``negatives`` rows of other labels that score between ``low_percent`` and ``high_percent`` of the
    positive, both included; a negative positive score has no such rows. Rows with a NULL label, and
    vectors that are NULL or empty or hold a NULL or non-finite component, take no part; vectors of
    different lengths are not compared; of rows with one key, the smallest vector counts.
    """
    whole = materialize(whole_vectors(vectors, key, vector, label))
    blocks = block_count(whole.count(), whole.sparkSession.sparkContext.defaultParallelism)
    named = vectors.where(anchors).select(F.col(f"`{key}`").cast("long").alias("id")).distinct()
    asking = materialize(whole.join(named, "id", "left_semi"))

    def window(low, high):
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    open_ = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = materialize(_in_windows(whole, asking.withColumn("windows", open_), blocks, True, positives))
    found = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "item", "score"))).alias("found"))
    asked = asking.join(found.select(F.col("anchor").alias("id"), "found"), "id").withColumn(
        "windows", F.transform("found", lambda f: window(F.ceil(f.score * low_percent / 100), F.floor(f.score * high_percent / 100)))
    )
    chosen = _in_windows(whole, asked.drop("found"), blocks, False, negatives)
    positive = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("item").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("item").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
