"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order. Close vectors have
nearly the same ones, so candidates are vectors that share at least three of their first six pivots.
They meet in inverted lists keyed by three pivots, and each pair is then verified by its exact cosine.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize

from .groups import Forest, components, in_blocks, runs

PREFIX, SHARED = 6, 3
#: Largest cosine between two pivots.
APART = 0.8
_CHOICES = np.array(list(combinations(range(PREFIX), SHARED)))


def _unit(flat: np.ndarray) -> np.ndarray:
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def pivots_of(vectors: DataFrame, count: int) -> dict[int, np.ndarray]:
    """For each vector length, at most ``count`` unit vectors that lie well apart.

    They come from the ``8 * count`` distinct vectors with the smallest hashes. Of a crowd of similar
    vectors only one becomes a pivot: several would be equally near to the whole crowd, and their
    order would say nothing.
    """
    chosen = vectors.select("vector", F.xxhash64("vector").alias("place")).distinct().orderBy("place").limit(8 * count)
    by_size: dict[int, list[np.ndarray]] = {}
    for row in chosen.collect():
        found = by_size.setdefault(len(row.vector), [])
        unit = _unit(np.array([row.vector]) / np.abs(row.vector).max())[0]
        if len(found) < count and (not found or (np.array(found) @ unit).max() < APART):
            found.append(unit)
    return {n: np.array(rows) for n, rows in by_size.items()}


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each unit vector, nearest first; ties go to the lower number."""
    return np.argsort(-(vectors @ pivots.T).round(12), axis=1, kind="stable")[:, :PREFIX]


def list_keys(prefix: np.ndarray) -> np.ndarray:
    """One key for each choice of three pivots of a prefix, whatever their order."""
    three = np.sort(prefix[:, _CHOICES], axis=2).astype(np.int64)
    return three[..., 0] << 40 | three[..., 1] << 20 | three[..., 2]


def _first_shared(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Key of the three lowest pivots that ``one`` shares with each of ``others``: the list that counts the pair."""
    common = np.where((others[:, :, None] == one).any(axis=2), others, 1 << 19)
    three = np.sort(common, axis=1)[:, :SHARED].astype(np.int64)
    return three[:, 0] << 40 | three[:, 1] << 20 | three[:, 2]


def near_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    pivots: int = 256,
) -> DataFrame:
    """(key, n_links, component_id, kept) of every vector.

    Vectors of one label are linked if their cosine is at least ``threshold``. A NULL label, and a
    vector that is NULL, empty, zero or holds NULL or non-finite components link with nothing. Equal
    vectors are compared once and counted in full. ``component_id`` is the smallest key that links
    lead to. The index is approximate: pairs that share fewer than three of their six nearest pivots
    are missed. Pivots come from a bounded sample of ``pivots`` vectors; all vectors are indexed.
    """
    every = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = every.where(
        F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda v: v != 0)
    ).select("id", F.xxhash64("label").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    grouped = usable.groupBy("label", "vector").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    classes = materialize(grouped)
    reference = pivots_of(classes, pivots)

    def describe(batches):
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for n in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == n)))
                flat = np.ascontiguousarray(part.column("vector").flatten().to_numpy().reshape(-1, n))
                # scaled first, so that neither very small nor very large components lose the length
                unit = _unit(flat / np.abs(flat).max(axis=1, keepdims=True))
                prefix = nearest_pivots(unit, reference[n]) if n in reference else np.zeros((len(unit), 0), int)
                prefix = np.pad(prefix, ((0, 0), (0, PREFIX - prefix.shape[1])), constant_values=0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("label"), part.column("class"), part.column("copies"),
                        pa.array([r.tobytes() for r in unit], pa.binary()),
                        pa.array([r.tobytes() for r in prefix.astype(np.int32)], pa.binary()),
                        pa.array(list(list_keys(prefix)), pa.list_(pa.int64())),
                    ],
                    names=["label", "id", "copies", "unit", "prefix", "lists"],
                )

    described = classes.mapInArrow(
        describe, "label long, id long, copies long, unit binary, prefix binary, lists array<long>"
    )
    entries = described.select("label", "id", F.explode(F.array_distinct("lists")).alias("list"))
    shared = entries.groupBy("label", "list").agg(F.count("*").alias("size")).where("size > 1")
    met = entries.join(shared, ["label", "list"]).join(described.select("id", "copies", "unit", "prefix"), "id")

    def compare(batches):
        for group in runs(batches, ["label", "list", "left_block", "right_block"]):
            ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
            this = group.column("list")[0].as_py()
            across = group.column("left_block")[0] != group.column("right_block")[0]
            units = group.column("unit").to_pylist()
            size = np.array([len(u) for u in units])
            prefix = np.frombuffer(b"".join(group.column("prefix").to_pylist()), np.int32).reshape(-1, PREFIX)
            links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
            for n in np.unique(size):
                rows = np.flatnonzero(size == n)
                unit = np.frombuffer(b"".join(units[r] for r in rows), np.float64).reshape(len(rows), -1)
                near = np.triu(unit @ unit.T >= threshold, 1)
                for i in np.flatnonzero(near.any(axis=1)):
                    one, others = rows[i], rows[np.flatnonzero(near[i])]
                    if across:
                        others = others[block[others] != block[one]]
                    others = others[_first_shared(prefix[one], prefix[others]) == this]
                    links[one] += copies[others].sum()
                    links[others] += copies[one]
                    forest.link(one, others)
            some = np.flatnonzero(links)
            if not len(some):
                continue
            a, b = np.array(forest.edges, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict(
                {
                    "a": np.concatenate([ids[some], ids[a]]),
                    "b": pa.array([None] * len(some) + ids[b].tolist(), pa.int64()),
                    "links": np.concatenate([links[some], np.zeros(len(a), np.int64)]),
                }
            )

    found = materialize(in_blocks(met, ["label", "list"], "id", "size").mapInArrow(compare, "a long, b long, links long"))
    group = components(found.where("b IS NOT NULL"))
    links = found.where("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    per_class = (
        classes.select("label", "vector", "class", "copies")
        .join(links, F.col("class") == F.col("a"), "left")
        .join(group, F.col("class") == F.col("id"), "left")
        .select("label", "vector", "class", "copies", "links", "component")
    )
    of_vector = usable.join(per_class, ["label", "vector"]).select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class").alias("component_id"),
    )
    rest = every.select("id").join(of_vector.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")), "id", "left")
    return rest.select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col("component_id") == F.col(key))
