"""Hand-worked cases for the rules that are easy to get subtly wrong.

Every input here is a small frame built by the test, with odd rows (NULLs,
ties, blank text, repeated keys) mixed in on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions.clock import clock_to_minutes
from matchform.functions.odds import american_to_decimal, implied_probability
from matchform.operators import model, odds, players, ratings, timeseries


def d(day: int, month: int = 10, year: int = 2021) -> dt.date:
    return dt.date(year, month, day)


def test_clock_text_to_minutes(spark):
    cases = [
        ("34:30", 34.5), (" 7 : 15 ", 7.25), ("12", 12.0), ("", 0.0), (None, 0.0), ("DNP", 0.0),
        ("1:2:3", 0.0), ("00", 0.0), (" ", 0.0), ("34:10:00", 0.0), ("7.5", 7.5), ("a:b", 0.0),
    ]
    df = spark.createDataFrame(cases, "text string, want double")
    got = df.select("want", clock_to_minutes("text").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_american_odds_examples(spark):
    df = spark.createDataFrame([(-150,), (130,), (None,), (0,)], "a int")
    rows = df.select(
        american_to_decimal(F.col("a")).alias("dec"),
        implied_probability(american_to_decimal(F.col("a"))).alias("p"),
    ).collect()
    assert rows[0].dec == pytest.approx(1.666667, abs=1e-6) and rows[0].p == pytest.approx(0.6)
    assert rows[1].dec == pytest.approx(2.3) and rows[1].p == pytest.approx(0.434783, abs=1e-6)
    assert rows[2].dec is None and rows[2].p is None
    assert rows[3].dec is None and rows[3].p is None


def test_no_vig_probabilities_sum_to_one(spark):
    quotes = spark.createDataFrame(
        [(1, "b1", "home", -150), (1, "b1", "away", 130), (2, "b1", "home", -110), (3, "b2", "away", None),
         (3, "b2", "home", 120)],
        "game_id long, book string, side string, american_odds int",
    )
    dec = odds.decimal_odds(quotes)
    fair = {(r.game_id, r.side): r for r in odds.no_vig_probabilities(dec).collect()}
    assert set(fair) == {(1, "home"), (1, "away")}
    assert fair[(1, "home")].fair_probability == pytest.approx(0.579832, abs=1e-6)
    assert fair[(1, "away")].fair_probability == pytest.approx(0.420168, abs=1e-6)
    assert fair[(1, "home")].margin == pytest.approx(fair[(1, "away")].margin)


_TEAM_GAME = "game_id long, team_id long, season int, date date, is_home_game boolean, game_won int"


def _two_wins(spark):
    return spark.createDataFrame(
        [(1, 1, 2021, d(20), True, 1), (1, 2, 2021, d(20), False, 0),
         (2, 1, 2021, d(22), True, 1), (2, 2, 2021, d(22), False, 0)],
        _TEAM_GAME,
    )


def test_elo_pre_game_example(spark):
    got = {(r.game_id, r.team_id): r for r in ratings.elo_pre_game(_two_wins(spark)).collect()}
    for key in [(1, 1), (1, 2)]:
        assert got[key].team_elo == 1500 and got[key].opponent_elo == 1500
    assert got[(2, 1)].team_elo == pytest.approx(1510) and got[(2, 1)].opponent_elo == pytest.approx(1490)
    assert got[(2, 2)].team_elo == pytest.approx(1490) and got[(2, 2)].season_elo == pytest.approx(1490)


def test_elo_replay_per_row_example(spark):
    got = {(r.game_id, r.team_id): r for r in ratings.elo_replay_per_row(_two_wins(spark)).collect()}
    assert (got[(1, 1)].team_elo, got[(1, 1)].opponent_elo) == (1500, 1500)
    assert (got[(1, 2)].team_elo, got[(1, 2)].opponent_elo) == (pytest.approx(1490), pytest.approx(1510))
    assert got[(2, 1)].team_elo == pytest.approx(1519.424989, abs=1e-6)
    assert got[(2, 1)].opponent_elo == pytest.approx(1480.575011, abs=1e-6)
    assert got[(2, 2)].team_elo == pytest.approx(1471.688566, abs=1e-6)
    assert got[(2, 2)].opponent_elo == pytest.approx(1528.311434, abs=1e-6)


def test_elo_total_is_conserved_and_season_pool_restarts(spark):
    rows = []
    game = 0
    for season in (2021, 2022):
        for day in range(1, 11):
            for home, away in ((1, 2), (3, 4), (1, 3)):
                game += 1
                won = (game * 7 + home) % 3 != 0
                rows.append((game, home, season, d(day, 11, season), True, int(won)))
                rows.append((game, away, season, d(day, 11, season), False, int(not won)))
    # a game with one team row only gets no rating
    rows.append((999, 5, 2022, d(12, 11, 2022), True, 1))
    tg = spark.createDataFrame(rows, _TEAM_GAME)
    pre = ratings.elo_pre_game(tg)
    lone = pre.where("game_id = 999").first()
    assert lone.team_elo is None and lone.season_elo is None
    first_2022 = pre.where("season = 2022").orderBy("date", "game_id").first()
    assert first_2022.season_elo == 1500 and first_2022.team_elo != 1500
    state = ratings.fold_ratings_forward(None, ratings.game_sides(tg).where("played"))
    assert sum(r.elo for r in state.collect()) == pytest.approx(1500 * 4)


def test_rating_store_day_by_day_equals_full_replay(spark, tmp_path):
    rows = []
    for g, (day, home, away, won) in enumerate(
        [(1, 1, 2, 1), (1, 3, 4, 0), (2, 2, 3, 1), (3, 1, 4, 0), (3, 2, 1, 1), (4, 4, 3, 1)], start=1
    ):
        rows.append((g, home, 2021, d(day), True, won))
        rows.append((g, away, 2021, d(day), False, 1 - won))
    tg = spark.createDataFrame(rows, _TEAM_GAME)
    full = ratings.RatingStore(spark, str(tmp_path / "full")).update(tg)
    daily = ratings.RatingStore(spark, str(tmp_path / "daily"))
    for day in (1, 2, 3, 3, 4):
        step = daily.update(tg, through=d(day))
    a = sorted((r.team_id, round(r.elo, 9), r.games_rated) for r in full.collect())
    b = sorted((r.team_id, round(r.elo, 9), r.games_rated) for r in step.collect())
    assert a == b


def test_win_streak_is_one_short(spark):
    results = [1, 1, 1, 0, 0, 1, 1]
    df = spark.createDataFrame(
        [(i, 7, 2021, d(i + 1), True, r) for i, r in enumerate(results)], _TEAM_GAME
    )
    got = [r.win_streak for r in timeseries.add_win_streak(df).orderBy("date").collect()]
    assert got == [None, 0, 1, 2, 0, -1, 0]
    usual = [r.win_streak for r in timeseries.add_win_streak(df, start=1).orderBy("date").collect()]
    assert usual == [None, 1, 2, 3, -1, -2, 1]


def test_rest_days_restart_each_season(spark):
    df = spark.createDataFrame(
        [(1, 7, 2021, d(20), True, 1), (2, 7, 2021, d(21), True, 1), (3, 7, 2021, d(25), True, 0),
         (4, 7, 2022, d(20, 10, 2022), True, 0)],
        _TEAM_GAME,
    )
    got = [r.days_since_last_game for r in timeseries.add_rest_days(df).orderBy("date").collect()]
    assert got == [None, 1, 4, None]


def test_trailing_mean_keeps_null_slots(spark):
    df = spark.createDataFrame(
        [(1, i, d(i + 1), v) for i, v in enumerate([10.0, 20.0, None, 40.0, 50.0])],
        "player_id long, game_id long, date date, x double",
    )
    out = players.trailing_mean_columns(df, "player_id", ["x"], n=2)
    assert [r.x_rolling2 for r in out.orderBy("date").collect()] == [None, 10.0, 15.0, 20.0, 40.0]


def test_importance_weights(spark):
    df = spark.createDataFrame(
        [(30.0, 0.1, 0.2, 4.0, 20.0), (30.0, None, 0.2, 4.0, 20.0)],
        "minutes_rolling15 double, pie_rolling15 double, usage_percentage_rolling15 double, "
        "net_rating_rolling15 double, pts_rolling15 double",
    )
    got = [r.v for r in df.select(players.importance(df).alias("v")).collect()]
    assert got[0] == pytest.approx(14.65) and got[1] is None


def test_classification_metrics_and_auc_example(spark):
    scored = spark.createDataFrame(
        [("validation", 1, 1, 0.9), ("validation", 2, 1, 0.4), ("validation", 3, 0, 0.4), ("validation", 4, 0, 0.1),
         ("test", 5, 1, 0.7), ("test", 6, 1, 0.2)],
        "split string, game_id long, home_team_won int, score double",
    ).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    m = {r.split: r for r in model.classification_metrics(scored).collect()}
    v = m["validation"]
    assert (v.accuracy, v.precision, v.recall) == (0.75, 1.0, 0.5)
    assert v.f1 == pytest.approx(0.666667, abs=1e-6)
    auc = {r.split: r.auc for r in model.roc_auc(scored).collect()}
    assert auc["validation"] == pytest.approx(0.875)
    assert auc["test"] is None


def test_chronological_split_sizes(spark):
    games = spark.createDataFrame(
        [(i, d(1 + i // 2, 11)) for i in range(25)], "game_id long, date date"
    ).repartition(5)
    sizes = {r.split: r.rows for r in model.split_summary(model.chronological_split(games)).collect()}
    assert sizes == {"train": 20, "validation": 2, "test": 3}


def test_stratified_folds_are_contiguous_per_label(spark):
    labels = [1, 0, 1, 1, 0, 1, 1, 0, 1, 1]
    train = spark.createDataFrame(
        [(i, d(i + 1, 11), y) for i, y in enumerate(labels)], "game_id long, date date, home_team_won int"
    )
    folds = {r.game_id: r.fold for r in model.stratified_folds(train).collect()}
    # sorted labels 0,0,0,1,1,1,1,1,1,1: fold 0 gets positions 0,3,6,9 -> one 0 and three 1s
    zeros = [folds[i] for i, y in enumerate(labels) if y == 0]
    ones = [folds[i] for i, y in enumerate(labels) if y == 1]
    assert zeros == [0, 1, 2]
    assert ones == [0, 0, 0, 1, 1, 2, 2]


def test_expected_value_and_best_bets(spark):
    decimal = spark.createDataFrame(
        [(1, "b1", "home", 5.0 / 3.0), (1, "b1", "away", 2.3), (1, "b2", "home", 1.9), (1, "b3", "home", 1.9),
         (1, "b4", "home", 1.6), (2, "b1", "home", None), (3, "b1", "home", 2.0)],
        "game_id long, book string, side string, decimal_odds double",
    )
    probability = spark.createDataFrame([(1, 0.65), (2, 0.5)], "game_id long, home_win_probability double")
    ev = {(r.book, r.side): r for r in odds.expected_value(decimal, probability).collect()}
    assert ev[("b1", "home")].expected_value == pytest.approx(0.083333, abs=1e-6)
    assert ev[("b1", "away")].probability == pytest.approx(0.35)
    assert ev[("b1", "away")].expected_value == pytest.approx(-0.195)
    assert len(ev) == 5  # no price for game 2, no probability for game 3
    rows = odds.best_value_bets(odds.expected_value(decimal, probability)).collect()
    assert sorted((r.book, r.side) for r in rows) == [("b1", "home"), ("b2", "home"), ("b3", "home"), ("b4", "home")]
    best = {r.book: r for r in rows}
    # 0.235, 0.235, 0.083333 and 0.04: tied leaders share rank 1, the next is 3
    assert (best["b2"].rank_in_game, best["b3"].rank_in_game, best["b1"].rank_in_game) == (1, 1, 3)
    assert best["b2"].best and best["b3"].best and not best["b1"].best
    assert best["b4"].rank_in_game == 4


def test_elo_does_not_depend_on_input_order_or_partitioning(spark):
    rows = []
    for g in range(1, 61):
        home, away = (g % 5) + 1, ((g * 3) % 5) + 1
        if home == away:
            away = home % 5 + 1
        won = (g * 7) % 3 != 0
        rows.append((g, home, 2021 + g // 30, d(1 + g % 28, 11, 2021 + g // 30), True, int(won)))
        rows.append((g, away, 2021 + g // 30, d(1 + g % 28, 11, 2021 + g // 30), False, int(not won)))
    tg = spark.createDataFrame(rows, _TEAM_GAME)
    shuffled = spark.createDataFrame(list(reversed(rows)), _TEAM_GAME).repartition(7)

    def table(df):
        return sorted((r.game_id, r.team_id, round(r.team_elo, 9), round(r.season_elo, 9))
                      for r in ratings.elo_pre_game(df).collect())

    assert table(tg) == table(shuffled)
