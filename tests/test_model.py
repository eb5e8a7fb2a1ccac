"""The outcome model beats the majority class on held-out games and refits to the same output."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from matchform.plans import model


def test_model_beats_majority_and_is_repeatable(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = model.train_outcome_model(spark, folder)
    test = first.where(F.col("split") == "test")
    accuracy = test.agg(F.avg((F.col("prediction") == F.col("home_team_won")).cast("double"))).first()[0]
    home_rate = model.split_rows(spark, folder).where(F.col("split") == "train").agg(F.avg("home_team_won")).first()[0]
    assert accuracy > max(home_rate, 1 - home_rate)
    assert all(0.0 <= r.probability <= 1.0 for r in first.select("probability").collect())
    again = model.train_outcome_model(spark, folder)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
