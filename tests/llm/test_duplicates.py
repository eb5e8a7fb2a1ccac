"""Joins on similar texts, embeddings and passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matchform.llm import groups, jaccard_join, pivot_index, repeated_phrases

from .conftest import prose


def components_of(ids, links):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {i: top(i) for i in ids}


def variants():
    texts = [None, "", "one two", "one two", "one two three"]
    for g in range(6):
        words = prose(g, 120).split()
        for v in range(7):
            copy = list(words)
            for at in random.Random(g * 10 + v).sample(range(120), v):
                copy[at] = f"new{v}"
            texts.append(" ".join(copy))
    return texts


def test_similar_texts(docs, monkeypatch):
    texts = variants()
    sets = [(w := (t or "").split()) and {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for t in texts]
    links = [
        (a, b) for b in range(len(sets)) for a in range(b)
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9
    ]
    want = components_of(range(len(sets)), links)
    for r in jaccard_join.similar_texts(docs(texts)).collect():
        assert (r.n_links, r.component_id) == (sum(r.doc_id in pair for pair in links), want[r.doc_id])
        assert r.kept == (r.component_id == r.doc_id)


def test_groups_larger_than_a_block(spark):
    rows = spark.createDataFrame([(1, i, 50) for i in range(50)] + [(2, 99, 1)], "g long, id long, size long")
    dealt = groups.in_blocks(rows, ["g"], "id", "size", block_rows=10).collect()
    met = set()
    by_pair = {}
    for r in dealt:
        by_pair.setdefault((r.g, r.left_block, r.right_block), []).append(r)
    for (_, left, right), members in by_pair.items():
        pairs = [(a.id, b.id) for a in members for b in members if a.id < b.id and (left == right or a.block != b.block)]
        assert not met & set(pairs)
        met |= set(pairs)
    assert len(met) == 50 * 49 // 2


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 100)], "a long, b long")
    assert dict(map(tuple, groups.components(edges).collect())) == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_similar_embeddings(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(25, 16))
    vectors = [(c + rng.normal(size=16) * 0.08).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v, None if i % 50 == 49 else i % 2) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, y in rows[:202] if y is not None}
    links = [(a, b) for b in good for a in good if a < b and a % 2 == b % 2 and good[a] @ good[b] >= 0.98]
    found = {r.vec_id: r for r in pivot_index.near_duplicates(frame, pivots=64).collect()}
    assert len(found) == len(rows) and all(found[i].n_links == 0 for i in range(202, 207))
    assert all(found[i].n_links <= sum(i in pair for pair in links) for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.9 * 2 * len(links)


@pytest.mark.parametrize("common", [1000, 2])
def test_repeated_passages(docs, monkeypatch, common):
    monkeypatch.setattr(repeated_phrases, "COMMON", common)
    shared = [prose(900 + i, 13 + 5 * i) for i in range(4)]
    texts = [f"{prose(i, 30)}\n{shared[i % 4]}  {prose(50 + i, 20)}" for i in range(12)] + [None, "", prose(3, 12), shared[2], shared[2]]
    seen, want = {}, []
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at : at + 13]), i) < i:
                gone |= set(range(at, at + 13))
        want.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    rows = repeated_phrases.without_repeats(docs(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, " ".join((r.kept_text or "").split())) for r in rows] == want


def test_layout_around_a_passage_stays(docs):
    shared = prose(7, 20)
    layout = "Name\té  Count\n  one\t1\n\n{}\n\n    if x:\n        go()\n"
    texts = [shared, layout.format(shared.replace(" ", "\n", 3)), f"{shared}\n", layout]
    rows = repeated_phrases.without_repeats(docs(texts)).orderBy("doc_id").collect()
    assert [r.kept_text for r in rows] == [shared, layout.format(""), "", layout]


def test_rows_that_come_several_times(docs):
    texts = docs([prose(1, 40), prose(1, 40), prose(2, 40)])
    rows = repeated_phrases.without_repeats(texts.union(texts).union(texts)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(0, 0)] * 3 + [(1, 40)] * 3 + [(2, 0)] * 3


def test_tables_without_rows(spark, docs):
    empty = docs([""]).limit(0)
    assert jaccard_join.similar_texts(empty).count() == repeated_phrases.without_repeats(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert pivot_index.near_duplicates(vectors).count() == 0
