"""Wide rows are shuffled, computed and kept no more often than needed, whatever the session's settings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchform.operators.matchup import MODEL_FEATURES
from matchform.operators.model import fit_input, train_model
from matchform.plans import features, model
from matchform.session import joins_in_place, materialize

SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "true", "spark.sql.debug.maxToStringFields": "1000"}


@pytest.fixture
def kept(spark, monkeypatch):
    """(columns, physical plan) of every frame that a job checkpoints under Spark's own default settings."""
    frames = []
    kind = type(spark.range(1))
    checkpoint = kind.checkpoint

    def recorded(df, eager=True):
        frames.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        return checkpoint(df, eager)

    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    monkeypatch.setattr(kind, "checkpoint", recorded)
    yield frames
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    for name, value in before.items():
        spark.conf.set(name, value)


def test_player_rows_are_shuffled_once_by_player_and_once_by_game(spark, small_dir, kept):
    features.team_game_rows(spark, small_dir)
    [(_, plan)] = kept
    assert plan.count("Exchange hashpartitioning") == 3  # box scores, advanced stats, both joined


def test_split_reads_the_tables_once(spark, small_dir, kept):
    model.split_rows(spark, small_dir)
    assert sum("FileScan" in plan for _, plan in kept) == 1


class _Fitting(Exception):
    pass


def test_upcoming_games_share_the_features_of_training(spark, small_dir, kept, monkeypatch):
    def stop(*_):
        raise _Fitting

    monkeypatch.setattr(model, "fit_and_store", stop)
    with pytest.raises(_Fitting):
        model.win_probability(spark, small_dir)
    assert not any("player_id" in columns for columns, _ in kept)
    assert sum("AS pace_rolling15" in plan for _, plan in kept) == 1


def test_copies_are_found_without_aggregating_wide_rows(spark, small_dir, kept):
    features.team_game_rows(spark, small_dir)
    [(_, plan)] = kept
    assert plan.count("SortAggregate") == 2  # the sums per team, partial and final


def test_results_carry_no_team_names(spark, small_dir, kept):
    model.split_rows(spark, small_dir)
    assert not any("min(home_team#" in plan for _, plan in kept)


def test_training_keeps_only_what_the_model_reads(spark, small_dir, kept):
    table = model.training_table(spark, small_dir)
    assert set(table.columns) == {"game_id", "date", "season", "home_team_won", "split", *MODEL_FEATURES}
    kept.clear()
    train_model(table.where("split = 'train'"), {"trees": 1})
    assert [columns for columns, _ in kept] == [["game_id", "label", "features"]]


def test_fitting_input_has_more_parts_for_more_games(spark, monkeypatch):
    monkeypatch.setattr("matchform.operators.model.GAMES_PER_PARTITION", 10)
    assert fit_input(spark.range(95).toDF("game_id")).rdd.getNumPartitions() == 10


def test_equal_columns_are_sought_among_kept_pairs(spark, small_dir, kept):
    features.collapse_equal_columns(spark, small_dir)
    columns, _ = kept[-1]
    assert {"home_team_elo", "away_team_elo"} <= set(columns)


def test_tasks_stay_small_enough_to_sort_in_memory(spark):
    first = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(first)
    spark.conf.set(first, "false")
    try:
        with joins_in_place(spark):  # about 50 MB, which one task takes by default
            parts = materialize(spark.range(3_000_000).select(F.rand(1).alias("x"), F.rand(2).alias("y")).repartition("x"))
    finally:
        spark.conf.set(first, before)
    assert parts.rdd.getNumPartitions() > 1
    assert spark.conf.get(size, None) is None
