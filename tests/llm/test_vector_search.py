"""Top-k search and hard negatives against plain loops over all pairs; all vectors are made up."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from matchform.llm import jobs, negative_windows, statements, uniform_threshold, vector_blocks
from matchform.llm.vector_blocks import inner

SCHEMA = "vec_id long, embedding array<double>, label int, score long, rank string"


def vectors(count: int, size: int, seed: int = 5) -> list[tuple]:
    """Random vectors among crowds of near and exact copies, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = [(i, (centres[i % 6] * (i % 3) + rng.normal(size=size)).tolist(), i % 4) for i in range(count)]
    rows += [(count + i, rows[0][1], i % 4) for i in range(5)]
    odd = [None, [], [math.nan] * size, [math.inf] * size, [None] * size, [0.0] * size, [1.0] * (size + 1), [-1.0] * size]
    rows += [(1000 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[1][1], None), (None, rows[1][1], 1)]
    return [(*r, 9, "x") for r in rows]


def whole(rows, labelled=False):
    return {
        i: (np.floor(256 * np.array(v)).astype(int), label) for i, v, label, *_ in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and not (labelled and label is None)
    }


def ranked(own, known):
    v = known[own][0]
    found = [(int(v @ x), i) for i, (x, _) in known.items() if i != own and len(x) == len(v)]
    return sorted(found, key=lambda f: (-f[0], f[1]))


@pytest.fixture(params=[65_536, 30])
def block_rows(request, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", request.param)
    monkeypatch.setattr(vector_blocks, "SMALL_BLOCK_ROWS", request.param)


@pytest.mark.parametrize("lists, size", [(2, 12), (3, 7), (2, 1)])
def test_top_k_equals_all_pairs(spark, block_rows, lists, size):
    rows = vectors(120, size)
    known = whole(rows)
    got = uniform_threshold.top_k(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", k=4, lists=lists).collect()
    want = {
        (q, n, i, score) for q in known if q % 10 == 0 for n, (score, i) in enumerate(ranked(q, known)[:4], start=1)
    }
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("size", [12, 1])
def test_hard_negatives_equal_all_pairs(spark, block_rows, size):
    rows = vectors(120, size)
    known = whole(rows, labelled=True)
    want = set()
    for a in (i for i in known if i % 10 == 0):
        near = ranked(a, known)
        for p_score, p in [n for n in near if known[n[1]][1] == known[a][1]][:3]:
            inside = [n for n in near if known[n[1]][1] != known[a][1] and 30 * p_score <= 100 * n[0] <= 90 * p_score]
            want |= {(a, p, rank, n, p_score, score) for rank, (score, n) in enumerate(inside[:6], start=1)}
    found = negative_windows.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", positives=3, negatives=6)
    got = [tuple(r) for r in found.collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_few_and_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not uniform_threshold.top_k(none, "vec_id % 10 = 0").count()
    assert not negative_windows.hard_negatives(none, "vec_id % 10 = 0").count()
    # a row that comes twice counts once
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, 0, ""), (1, [0.5, 1.0], 1, 0, ""), (1, [0.5, 1.0], 1, 0, "")], SCHEMA)
    assert [tuple(r) for r in uniform_threshold.top_k(few, "vec_id % 10 = 0").collect()] == [(0, 1, 1, 256 * 128)]
    assert not negative_windows.hard_negatives(few, "vec_id % 10 = 0").count()


def test_large_numbers_are_not_rounded():
    a = np.array([[2.0**30 + 1, 1.0]])
    assert inner(a, a)[0, 0] == (2**30 + 1) ** 2 + 1


def test_jobs_equal_their_statements(spark, small_dir):
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{small_dir}/embeddings.parquet'")
    for job, statement in ((jobs.nearest_vectors, statements.NEAREST_VECTORS), (jobs.hard_negatives, statements.HARD_NEGATIVES)):
        got = [tuple(r) for r in job(spark, small_dir).collect()]
        assert sorted(got) == sorted(duck.execute(statement).fetchall())
