"""Jobs that follow from results alone don't compute the players' form and statistics."""

from __future__ import annotations

import pytest

from matchform.operators import model as operators
from matchform.plans import features, model

JOBS = [
    model.chronological_split,
    model.split_summary,
    model.stratified_folds,
    model.classification_metrics,
    model.roc_auc,
    features.team_ratings_current,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_statistics_are_computed(spark, small_dir, monkeypatch, job):
    plans = []
    keep = operators.materialize

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df)

    for module in (operators, features, model):
        monkeypatch.setattr(module, "materialize", recorded)
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        job(spark, small_dir)
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    assert any("Relation" in plan for plan in plans)
    assert not any("avg(usage_percentage" in plan for plan in plans)
