"""Hand-worked absences, odds movement, box-score corrections, backtests and feature importance; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from matchform.operators import boxscores, model, odds, players


def d(day, month=10):
    return dt.date(2023, month, day)


def test_absence_spells(spark):
    days = [(20, True), (22, False), (25, True), (27, True)]
    rows = [(5, 2023, d(day), absent) for day, absent in days] + [(5, 2024, d(28), True), (5, 2024, d(30), None), (6, 2023, d(20), False)]
    found = boxscores.absence_spells(spark.createDataFrame(rows, "player_id long, season int, date date, is_absent boolean"))
    assert sorted(map(tuple, found.collect()), key=repr) == [
        (5, 2023, d(20), d(20), 1, d(22)), (5, 2023, d(25), d(27), 2, None), (5, 2024, d(28), d(28), 1, d(30)),
    ]


def test_results_without_player(spark):
    schema = (
        "game_id long, team_id long, player_id long, season int, date date, home_team_id long, visitor_team_id long,"
        " home_score int, visitor_score int, is_absent boolean"
    )
    rows = [
        (1, 10, 5, 2023, d(1), 10, 20, 100, 90, False), (2, 10, 5, 2023, d(2), 20, 10, 99, 95, False),
        (3, 10, 5, 2023, d(3), 10, 20, None, 92, True), (3, 20, 7, 2023, d(3), 10, 20, 80, None, False),
        (4, 10, 5, 2023, d(4), 10, 20, None, 92, True), (5, 30, 5, 2023, d(5), 30, 20, 70, 70, True),
        (None, 10, 5, 2023, d(6), 10, 20, 1, 2, True),
    ]
    found = players.results_without_player(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == [(2023, 10, 5, 2, 1, 3.0, 1, 0, -12.0), (2023, 30, 5, 0, 0, None, 1, 0, 0.0)]


def test_model_against_market(spark):
    games = spark.createDataFrame([(g, d(1), "Reds", "Blues") for g in range(1, 6)], "game_id long, date date, home_team string, away_team string")
    picks = spark.createDataFrame([(1, "Reds"), (2, "Blues"), (3, None), (4, "reds")], "game_id long, predicted_winner string")
    market = spark.createDataFrame([(1, 2, 0.4), (2, 1, 0.3), (3, 1, 0.7), (5, 1, 0.5 + 1e-7)], "game_id long, books long, mean_fair_home double")
    found = {r.game_id: (r.model_pick, r.books, r.market_pick, r.agree) for r in odds.model_against_market(games, picks, market).collect()}
    assert found == {
        1: ("home", 2, "away", False), 2: ("away", 1, "away", True), 3: (None, 1, "home", None),
        4: (None, 0, None, None), 5: (None, 1, None, None),
    }


def test_landed_lines_that_disagree_settle_nothing(spark):
    numbers = ", ".join(f"{c} double" for c in boxscores.CORRECTABLE)
    rest = [None] * (len(boxscores.CORRECTABLE) - 3)
    landed = spark.createDataFrame([(d(1), 5, 1.0, 2.0, float("nan"), *rest), (d(1), 5, 1.0, 3.0, 4.0, *rest)], f"date date, player_id long, {numbers}")
    box = spark.createDataFrame([(d(1), 5, float("nan"), 9.0, 8.0, *rest)] * 2, landed.schema)
    found = boxscores.corrections(box, boxscores.settled_numbers(landed))
    assert sorted(tuple(r)[2:] for r in found.collect()) == [("fgm", 8.0, 4.0), ("home_score", None, 1.0)]


@pytest.fixture(scope="module")
def made_up_games(spark):
    rows = [(g, 2021 + g % 3, float(g * 7 % 40), 3.0, None if g % 5 == 0 else float(g % 11), 1500.0 + g % 2, 1500.0, int(g * 7 % 40 < 20)) for g in range(240)]
    return spark.createDataFrame(
        rows, "game_id long, season int, telling double, constant double, noise double, home_team_elo double, away_team_elo double, home_team_won int"
    )


FEATURES = ["telling", "constant", "noise"]


def test_backtest_learns_from_earlier_seasons_only(spark, made_up_games):
    # in the last season the rule is turned round, which no earlier season tells
    turned = made_up_games.selectExpr("* EXCEPT (home_team_won)", "IF(season = 2023, 1 - home_team_won, home_team_won) AS home_team_won")
    found = {r.season: r for r in model.season_backtest(turned, {"trees": 3}, FEATURES).collect()}
    assert {s: (r.train_games, r.games, r.model_accuracy) for s, r in found.items()} == {2022: (80, 80, 1.0), 2023: (160, 80, 0.0)}
    assert found[2022].home_accuracy == turned.where("season = 2022").selectExpr("avg(home_team_won)").first()[0]
    assert found[2022].elo_accuracy == turned.where("season = 2022").selectExpr("avg(int(int(home_team_elo > 1500) = home_team_won))").first()[0]
    assert model.season_backtest(turned.where("season = 2021"), None, FEATURES).count() == 0


def test_shuffling_a_telling_feature_costs_accuracy(spark, made_up_games):
    fitted = model.train_model(made_up_games.where("season < 2023"), {"trees": 3}, FEATURES)
    found = {r.feature: r for r in model.shuffled_importance(fitted, made_up_games.where("season = 2023"), FEATURES).collect()}
    assert set(found) == set(FEATURES) and {r.test_accuracy for r in found.values()} == {1.0}
    assert found["constant"].importance == 0 and found["telling"].importance > 0.3 > abs(found["noise"].importance)
