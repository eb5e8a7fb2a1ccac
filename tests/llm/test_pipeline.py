"""Stages of the corpus pipeline on rows that are easy to lose or to keep twice."""

from __future__ import annotations

import pytest

import corpus_pipeline

from .conftest import prose


def test_one_row_of_each_document_stays(spark, docs):
    frame = docs([prose(1, 40), prose(1, 40), prose(2, 40)])
    left = corpus_pipeline.drop_near_duplicates(spark, frame.union(frame), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_texts_stay_when_no_language_is_known(spark, docs):
    frame = docs([prose(1, 40), None, "12 --", "é"]).selectExpr("*", "CAST(NULL AS string) AS lang")
    left = corpus_pipeline.identify_language(spark, frame, "")
    assert sorted((r.doc_id, r.lang) for r in left.collect()) == [(0, None), (3, None)]


@pytest.mark.parametrize("rows", [5, 0])
def test_stages_take_any_columns_and_no_rows(spark, docs, rows):
    # the password is made up
    shared = prose(7, 30)
    texts = [shared + " " + prose(1, 40), f"{prose(2, 40)} password = \"hunter22\" {shared}", prose(3, 30), None, ""]
    frame = docs(texts).selectExpr("*", "'en' AS lang", "id AS `meta.url`", "score AS _guess", "1 AS n_chars").limit(rows)
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, frame, "")
        if name == "packing":
            assert kept.select("doc_id").distinct().count() == rows and "sequence_id" in kept.columns
            continue
        assert kept.columns == frame.columns
        found = {r.doc_id: r.asDict() for r in kept.collect()}
        assert all(r["meta.url"] == "x" and r["_guess"] == 7 for r in found.values())
        if rows and name == "secrets":
            assert 'password = "<secret>"' in found[1]["text"] and found[0]["text"] == texts[0]
            assert found[1]["n_chars"] == len(found[1]["text"]) and found[3]["text"] is None
        if rows and name == "repeated_passages":
            assert shared in found[0]["text"] and shared not in found[1]["text"] and "hunter22" in found[1]["text"]
        if rows and name == "near_duplicates":
            assert {0, 1, 2} <= set(found)


def test_identified_languages_keep_windows_apart(spark, docs):
    texts = [prose(i, 60, "de" if i % 2 else "en") for i in range(40)]
    # the last ten have to be identified
    frame = docs(texts).selectExpr("*", "CASE WHEN doc_id < 30 THEN IF(doc_id % 2 = 1, 'de', 'en') END AS lang").coalesce(1)
    known = corpus_pipeline.identify_language(spark, frame, "")
    windows: dict[int, set] = {}
    for r in corpus_pipeline.pack_windows(spark, known, "").collect():
        windows.setdefault(r.sequence_id, set()).add(r.doc_id)
    assert set().union(*windows.values()) == set(range(40)) and any(len(found) > 1 for found in windows.values())
    assert all(len({doc % 2 for doc in found}) == 1 for found in windows.values())
