"""Classifiers are judged on rows they have not learned from; odd rows have defined results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.llm import corpus_ratio, jobs, language_id, quality_votes, toxicity
from matchform.llm.labelled import held_out, labelled_sample

from .conftest import prose

ODD = [None, "", " \n\t ", "123 --- !!", "word " * 30_000]


def labelled(spark, rows):
    return spark.createDataFrame([(i, y, t) for i, (y, t) in enumerate(rows)], "key long, label string, text string")


def test_language_of_unseen_texts(spark, docs):
    sample = labelled(spark, [(lang, prose(i, 40, lang)) for i in range(20) for lang in ("en", "de")])
    model = language_id.fit(sample)
    frame = docs([prose(900 + i, 30, lang) for i in range(10) for lang in ("en", "de")] + ODD)
    found = frame.select("doc_id", language_id.identify("text", model, spark).alias("g")).orderBy("doc_id").collect()
    assert [r.g.lang_pred for r in found[:20]] == ["en", "de"] * 10
    assert [r.g.lang_pred for r in found[20:24]] == ["und"] * 4
    assert all(0 <= r.g.score <= 1 for r in found)


def test_models_without_rows(spark, docs):
    empty = labelled(spark, []).limit(0)
    frame = docs(["some text", None])
    assert {r[0].lang_pred for r in frame.select(language_id.identify("text", language_id.fit(empty), spark)).collect()} == {"und"}
    assert {r[0] for r in frame.select(toxicity.toxicity("text", toxicity.fit(empty), spark)).collect()} == {0.5}
    assert {r[0] for r in frame.select(quality_votes.votes("text", quality_votes.fit(empty), spark)).collect()} == {0.5}


def test_toxicity_of_unseen_texts(spark, docs):
    sample = labelled(spark, [(str(i % 2), f"{prose(i, i % 17 + 5)} {'Idiot!' * (i % 2)} {prose(i + 1000, 20)}") for i in range(400)])
    model = toxicity.fit(sample)
    assert len(model.bucket) < 2000  # the L1 term leaves few weights
    texts = [f"{prose(5000 + i, 20)} {'idiot' * (i % 2)} {prose(i + 7000, 20)}" for i in range(40)]
    scores = [r[0] for r in docs(texts + ODD).select(toxicity.toxicity("text", model, spark)).collect()]
    assert np.mean([(s >= 0.5) == bool(i % 2) for i, s in enumerate(scores[:40])]) > 0.9
    assert all(0 <= s <= 1 for s in scores)


def test_quality_of_unseen_texts(spark, docs):
    sample = labelled(spark, [(str(i % 2), prose(i, 40) if i % 2 else "## | ".join(prose(i, 40).split())) for i in range(60)])
    model = quality_votes.fit(sample)
    texts = [prose(700 + i, 40) if i % 2 else "## | ".join(prose(i, 40).split()) for i in range(20)]
    scores = [r[0] for r in docs(texts + ODD).select(quality_votes.votes("text", model, spark)).collect()]
    assert [s >= 0.3 for s in scores[:20]] == [bool(i % 2) for i in range(20)]
    assert all(0 <= s <= 1 for s in scores)


def test_statistics_by_hand(spark, docs):
    run = "a b c d e f g h"
    frame = docs([f"{run}\n{run}\nü# \n\n \n", None, "", "x\nx\nx y"])
    ratio = np.zeros(corpus_ratio.BUCKETS)
    rows = frame.select("doc_id", corpus_ratio.text_statistics("text", ratio, spark).alias("m")).orderBy("doc_id").collect()
    assert [tuple(r.m)[:5] for r in rows] == [(17, 18, 1, 1, 16), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (4, 4, 0, 1, 0)]


def test_ratio_separates_trusted_from_other_texts(spark, docs):
    good, bad = docs([prose(i, 50) for i in range(30)]), docs(["%% $$ " * 40] * 30)
    ratio = corpus_ratio.log_ratio(corpus_ratio.gram_counts(good), corpus_ratio.gram_counts(good.union(bad)))
    rows = docs([prose(99, 50), "%% $$ " * 40]).select(corpus_ratio.text_statistics("text", ratio, spark)["log_ratio"]).collect()
    assert rows[0][0] > 0 > rows[1][0]


def test_every_trusted_text_counts(spark, docs, tmp_path):
    frame = docs([prose(i, 40) for i in range(200)]).withColumn("apart", held_out("doc_id"))
    rare = F.translate("text", "abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшхыз")
    frame = frame.withColumn("text", F.when(F.col("apart"), rare).otherwise(F.col("text")))
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    frame.selectExpr("doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert frame.where("apart").count() > 10
    assert jobs.document_quality_rules(spark, str(tmp_path)).where("NOT kept").count() == 0


@pytest.mark.parametrize("per_label", [3, 50])
def test_sample_is_bounded_and_repeatable(spark, docs, per_label):
    frame = docs([f"t{i}" for i in range(200)])
    labels = spark.createDataFrame([(i, "a" if i % 10 else "b") for i in range(200)] + [(None, "a"), (3, None)], "doc_id long, y string")
    take = lambda n: sorted(labelled_sample(frame.repartition(n), labels.repartition(n), "y", per_label).collect())
    assert take(1) == take(5)
    counts = {y: sum(r.label == y for r in take(2)) for y in "ab"}
    assert counts["a"] == per_label and counts["b"] <= per_label
