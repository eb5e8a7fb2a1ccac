"""Similarity join of texts on word 5-grams, with Bayesian pruning of the candidate pairs.

MinHash bands propose pairs. Their MinHash values are then compared a few at a time, and a pair is
dropped as soon as the chance that it reaches the threshold, given the values seen, is negligible.
What is left is verified on the full sets of 5-grams.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize

from .chunk_tables import take_runs
from .groups import Forest, components, in_blocks, runs
from .text_arrays import inside_text, mix, ngrams, slices, words

SHINGLE_WORDS = 5
HASHES, BAND_HASHES, STEP = 128, 4, 16
_MULTIPLIERS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_OFFSETS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """After 16, 32, ... compared values: the fewest equal ones that keep a pair alive.

    With a flat prior, the similarity after m equal values of n follows a beta distribution, whose
    upper tail is a sum of binomial terms.
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return least


def alive(one: np.ndarray, others: np.ndarray, least: list[int]) -> np.ndarray:
    """Indices of the rows of ``others`` whose MinHash values stay close enough to those of ``one``."""
    left = np.arange(len(others))
    equal = np.zeros(len(others), np.int64)
    for k, fewest in enumerate(least):
        part = slice(k * STEP, (k + 1) * STEP)
        equal = equal + (others[left, part] == one[part]).sum(axis=1)
        keep = equal >= fewest
        left, equal = left[keep], equal[keep]
        if not len(left):
            break
    return left


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed 5-grams of all texts end to end, sorted within each text, and where each text starts.

    A text of one to four words has one shingle, all its words; one without words has none.
    """
    found = words(texts)
    count = np.diff(found.first)
    keep = inside_text(found.row, SHINGLE_WORDS)
    row = [found.row[: len(keep)][keep]]
    value = [mix(ngrams(found.hash, SHINGLE_WORDS)[keep])]
    for i in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        row.append(np.array([i]))
        value.append(mix(ngrams(found.hash[found.first[i] : found.first[i + 1]], int(count[i]))))
    row, value = np.concatenate(row), np.concatenate(value)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def min_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values (texts x hashes) of non-empty sets."""
    out = np.zeros((len(first) - 1, HASHES), np.uint32)
    if len(values):
        low = (values >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            h = low * _MULTIPLIERS[k] + _OFFSETS[k]
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x2C1B3C6D)
            out[:, k] = np.minimum.reduceat(h, first[:-1])
    return out


def _sketches(docs: DataFrame) -> DataFrame:
    """(id, digest of the shingle set, MinHash values) of every text with a word."""

    def run(batches):
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                values, first = shingle_sets(part)
                full = np.flatnonzero(np.diff(first))
                ids = batch.column(0).slice(at, len(part)).take(pa.array(full))
                at += len(part)
                if not len(full):
                    continue
                starts = np.append(first[full], first[-1])
                digest = np.stack([np.add.reduceat(mix(values + np.uint64(k)), starts[:-1]) for k in (1, 2)], axis=1)
                hashes = min_hashes(values, starts)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([r.tobytes() for r in rows], pa.binary()) for rows in (digest, hashes))],
                    names=["id", "digest", "hashes"],
                )

    return docs.mapInArrow(run, "id long, digest binary, hashes binary")


def _families(sketches: DataFrame, least: list[int]) -> DataFrame:
    """(id, component): texts tied together by pairs that survive the pruning."""
    bands = F.array(
        *(
            F.xxhash64(F.lit(b), F.substring("hashes", b * BAND_HASHES * 4 + 1, BAND_HASHES * 4))
            for b in range(HASHES // BAND_HASHES)
        )
    )
    keyed = sketches.select("id", F.explode(bands).alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = keyed.join(shared, "band").join(sketches.select("id", "hashes"), "id")
    keys = ["band", "left_block", "right_block"]

    def tie(batches):
        for group in runs(batches, keys):
            ids = group.column("id").to_numpy()
            hashes = np.frombuffer(b"".join(group.column("hashes").to_pylist()), np.uint32).reshape(-1, HASHES)
            forest = Forest(len(ids))
            for i in range(len(ids) - 1):
                others = forest.apart(i, np.arange(i + 1, len(ids)))
                if len(others):
                    forest.link(i, others[alive(hashes[i], hashes[others], least)])
            if forest.edges:
                a, b = np.array(forest.edges).T
                yield pa.RecordBatch.from_pydict({"a": ids[a], "b": ids[b]})

    return components(in_blocks(met, ["band"], "id", "size").mapInArrow(tie, "a long, b long"))


def _verified(texts: DataFrame, threshold: float, least: list[int]) -> DataFrame:
    """Links between the texts of each family: (a, NULL, texts linked to a) and (a, b, 0) for a tree of links.

    ``texts`` has family, members, id, copies (texts with the same set) and text.
    """

    def describe(batches):
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                values, first = shingle_sets(part)
                hashes = min_hashes(values, first)
                sets = [values[a:b].tobytes() for a, b in zip(first, first[1:])]
                others = [batch.column(c).slice(at, len(part)) for c in ("family", "members", "id", "copies")]
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [*others, pa.array(sets, pa.binary()), pa.array([h.tobytes() for h in hashes], pa.binary())],
                    names=["family", "members", "id", "copies", "shingles", "hashes"],
                )

    def compare(batches):
        for group in runs(batches, ["family", "left_block", "right_block"]):
            ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
            hashes = np.frombuffer(b"".join(group.column("hashes").to_pylist()), np.uint32).reshape(-1, HASHES)
            sets = group.column("shingles").to_pylist()
            size = np.array([len(s) // 8 for s in sets])
            start = np.cumsum(size) - size
            known, flat = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
            inside = np.zeros(len(known), np.int64)
            across = group.column("left_block")[0] != group.column("right_block")[0]
            links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
            for i in range(len(ids) - 1):
                others = np.arange(i + 1, len(ids))
                if across:  # pairs within a block are compared where the block meets itself
                    others = others[block[others] != block[i]]
                others = others[np.minimum(size[others], size[i]) >= threshold * np.maximum(size[others], size[i]) - 1e-9]
                others = others[alive(hashes[i], hashes[others], least)]
                if not len(others):
                    continue
                own = flat[start[i] : start[i] + size[i]]
                inside[own] = 1
                common = np.add.reduceat(
                    inside[take_runs(flat, start[others], size[others])], np.cumsum(size[others]) - size[others]
                )
                inside[own] = 0
                others = others[common >= threshold * (size[others] + size[i] - common) - 1e-9]
                links[i] += copies[others].sum()
                links[others] += copies[i]
                forest.link(i, others)
            some = np.flatnonzero(links)
            a, b = np.array(forest.edges, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict(
                {
                    "a": np.concatenate([ids[some], ids[a]]),
                    "b": pa.array([None] * len(some) + ids[b].tolist(), pa.int64()),
                    "links": np.concatenate([links[some], np.zeros(len(a), np.int64)]),
                }
            )

    described = texts.select("family", "members", "id", "copies", "text").mapInArrow(
        describe, "family long, members long, id long, copies long, shingles binary, hashes binary"
    )
    return in_blocks(described, ["family"], "id", "members").mapInArrow(compare, "a long, b long, links long")


def similar_texts(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, tolerance: float = 1e-6
) -> DataFrame:
    """(key, n_links, component_id, kept): each text's number of similar texts and its group.

    Two texts are linked if the Jaccard similarity of their sets of word 5-grams is at least
    ``threshold``. ``component_id`` is the smallest key that links lead to; ``kept`` marks the text
    with that key, one for each group. Texts with equal sets are compared once and counted in full.
    NULL and empty texts are linked with nothing. Keys are integers; of repeated keys each row counts
    as a text of its own but all get the same group. A pair at the threshold goes unproposed with a
    chance of 5 in 100 million.
    """
    least = fewest_matches(threshold, tolerance)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(_sketches(docs))
    classes = sketches.groupBy("digest").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    of_class = materialize(sketches.select("id", "digest").join(classes, "digest").select("id", "class", "copies"))
    alone = of_class.where("id = class").select("id", "copies").dropDuplicates(["id"])
    first = sketches.join(alone.select("id"), "id", "left_semi").dropDuplicates(["id"])
    family = _families(first, least).withColumnRenamed("component", "family")
    members = family.groupBy("family").agg(F.count("*").alias("members"))
    chosen = family.join(members, "family").join(alone, "id")
    texts = docs.join(chosen, "id").dropDuplicates(["id"])
    found = materialize(_verified(texts, threshold, least))
    group = components(found.where("b IS NOT NULL"))
    links = found.where("b IS NULL").groupBy("a").agg(F.sum("links").alias("links"))
    per_class = links.join(group, F.col("a") == F.col("id"), "left").select(F.col("a").alias("class"), "links", "component")
    grouped = of_class.join(per_class, "class", "left").select(
        "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id")
    )
    return (
        docs.select("id")
        .join(grouped.dropDuplicates(["id"]), "id", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id") == F.col(key))
    )
