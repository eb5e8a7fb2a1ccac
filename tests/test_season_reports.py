"""Hand-worked rows for season reports, score checks, late games and queries given as text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from matchform.functions.geo import vincenty_miles
from matchform.operators import boxscores, model, ratings, reports, rollup, venues
from matchform.plans import reports as report_plans
from matchform.sources.tables import GAMES_DDL

GAMES = "id long, date date, season int, home_team_id long, visitor_team_id long, home_team_city string"


def d(day, month=1, year=2024):
    return dt.date(year, month, day)


def test_schedule_strain(spark):
    games = spark.createDataFrame(
        [
            (1, d(1), 2023, 10, 20, "Ash"), (2, d(2), 2023, 30, 10, "B-town"), (3, d(4), 2023, 10, 20, "Lost"),
            (4, d(5), 2023, 10, 30, "Lost"), (5, d(9), 2023, 10, 30, None), (6, d(1, 3), 2024, 10, 20, "Ash"),
        ],
        GAMES,
    )
    aliases = spark.createDataFrame([("B-town", "Birch")], "alias string, city string")
    coords = spark.createDataFrame([("Ash", 40.0, -75.0), ("Birch", 42.0, -71.0)], "city string, lat double, lon double")
    found = {(r.season, r.team_id): r for r in venues.schedule_strain(games, aliases, coords).collect()}
    ten = found[2023, 10]
    assert (ten.games, ten.back_to_backs, ten.unknown_trips) == (5, 2, 2)  # to and from where nobody knows
    assert ten.miles == pytest.approx(vincenty_miles(40.0, -75.0, 42.0, -71.0).item())
    assert (found[2024, 10].games, found[2024, 10].miles, found[2024, 10].unknown_trips) == (1, 0.0, 0)
    assert found[2023, 30].unknown_trips == 2 and found[2023, 20].miles == 0


def test_travel_distance_rounds_known_trips_only(spark):
    coords = spark.createDataFrame([("Ash", 40.0, -75.0), ("Birch", 42.0, -71.0)], "city string, lat double, lon double")
    rows = [(i, 7, 2023, d(i), c) for i, c in enumerate(["Ash", "Birch", "Birch", "Lost", "Lost", "Ash", None], start=1)]
    trips = venues.add_travel_distance(spark.createDataFrame(rows, "game_id long, team_id long, season int, date date, game_city string"), coords)
    miles = round(vincenty_miles(40.0, -75.0, 42.0, -71.0).item())
    assert [r.travel_distance for r in trips.orderBy("game_id").collect()] == [None, miles, 0, None, None, None, None]


def test_score_reconciliation(spark):
    line = "date date, player_id long, home_team_id long, home_team string, visitor_team_id long, visitor_team string, team string, home_score int, visitor_score int, pts int"
    rows = [
        (d(1), 1, 10, "Reds", 20, "Blues", "Reds ", 30, None, 20), (d(1), 1, 10, "Reds", 20, "Blues", "Reds ", 30, None, 20),
        (d(1), 2, 10, "Reds", 20, "Blues", " Reds", 30, 15, 10), (d(1), 3, 10, "Reds", 20, "Blues", "Blues", 30, 15, None),
        (d(1), 4, 10, "Reds", 20, "Blues", "blues", 30, 15, 15), (d(2), 1, 10, "Reds", 30, "Greens", "Reds", 12, 9, 14),
        (d(3), 1, 10, "Reds", 30, "Greens", None, None, None, 14),
    ]
    found = boxscores.score_reconciliation(spark.createDataFrame(rows, line))
    assert sorted(tuple(r)[0:1] + tuple(r)[3:] for r in found.collect()) == [
        (d(1), "away", 1, 0, 15, 15), (d(2), "away", 0, 0, 9, 9), (d(2), "home", 1, 14, 12, -2),
    ]


def test_season_projection(spark):
    rows = [
        (1, d(1), 2023, "Final", 4, False, 1, "Old Reds", "", 2, "Blues", 90, 80), (2, d(2), 2023, "Final", 4, False, 2, "Blues", "", 1, "Reds", 70, 70),
        (3, d(3), 2023, "2024-01-03T00:00:00Z", 0, False, 1, "Reds", "", 2, "Blues", 0, 0),
        (4, d(4), 2023, "final", 4, False, 3, "Greens", "", 1, "Reds", 50, 60),
    ]
    elo = spark.createDataFrame([(1, 1700.0), (2, 1300.0)], "team_id long, elo double")
    found = {r.team_id: r for r in reports.season_projection(spark.createDataFrame(rows, GAMES_DDL), elo).collect()}
    reds, blues = found[1], found[2]
    assert (reds.team_name, reds.games_played, reds.wins, reds.games_left) == ("Reds", 2, 1, 2)
    assert reds.projected_wins == pytest.approx(1 + 10 / 11 + 1 / (1 + 10**-0.5))
    assert (blues.wins, blues.projected_wins) == (0, pytest.approx(1 / 11))
    assert sum(r.projected_wins for r in found.values()) == pytest.approx(3)  # four games, one of them tied


def test_calibration_bands(spark):
    rows = [("test", p, w) for p, w in ((0.0, 0), (0.3, 1), (0.39, 0), (0.7, 1), (1.0, 1), (0.95, 0))]
    found = model.calibration(spark.createDataFrame(rows, "split string, probability double, home_team_won int"))
    assert {(r.band, r.games, round(r.mean_probability, 9), r.home_win_share) for r in found.collect()} == {
        (0, 1, 0.0, 0.0), (3, 2, 0.345, 0.5), (7, 1, 0.7, 1.0), (9, 2, 0.975, 0.5),
    }


def test_absences_by_what_was_known(spark):
    rows = [(d(i), 2023, 5, float(m)) for i, m in enumerate((0, 20, 0), start=1)]
    flagged = boxscores.flag_absences(spark.createDataFrame(rows, "date date, season int, player_id long, minutes double"))
    assert [(r.date, r.earlier_mean_minutes, r.is_absent) for r in boxscores.absence_hindsight(flagged).collect()] == [(d(1), None, True)]


def test_late_games_take_the_ratings_back(spark, tmp_path):
    rows = []
    for g, (day, home, away, won) in enumerate([(1, 1, 2, 1), (2, 2, 3, 1), (3, 3, 1, 0), (4, 1, 2, 0), (4, 9, 8, 1)], start=1):
        rows += [(g, home, 2021 + day // 3, d(day), True, won), (g, away, 2021 + day // 3, d(day), False, 1 - won)]
    games = spark.createDataFrame(rows, "game_id long, team_id long, season int, date date, is_home_game boolean, game_won int")

    def state(df):
        return sorted((r.team_id, r.season, round(r.elo, 9), round(r.season_elo, 9), r.games_rated) for r in df.collect())

    whole = state(ratings.RatingStore(spark, str(tmp_path / "whole")).update(games))
    store = ratings.RatingStore(spark, str(tmp_path / "late"))
    for known in ("game_id = 1", "game_id IN (1, 3)", "game_id IN (1, 3, 4)", "game_id <> 5", "true", "true"):
        found = store.update(games.where(known))
        assert state(found) == state(ratings.fold_ratings_forward(None, ratings.game_sides(games.where(known)).where("played")))
    assert state(found) == whole


def test_scores_come_from_both_teams_rows(spark):
    metrics = ", ".join(f"{c} double" for c in ("pie", *(s for s, _ in rollup.MINUTE_WEIGHTED), *rollup.PLAIN_MEANS))
    counts = ", ".join(f"{c} int" for c, _ in rollup.SUMMED_COUNTS)
    schema = (
        "game_id long, team_id long, date date, season int, home_team_id long, visitor_team_id long, home_team string, visitor_team string,"
        f" home_score int, visitor_score int, game_postseason string, minutes double, is_absent boolean, joined_ids boolean, player_importance double, {metrics}, {counts}"
    )
    rest = [None] * (schema.count(",") + 1 - 11)
    rows = [
        (1, 10, d(1), 2023, 10, 20, None, "Blues", None, 88, None, *rest), (1, 20, d(1), 2023, 10, 20, "Reds", None, 90, None, "True", *rest),
    ]
    found = {r.team_id: r for r in rollup.roll_up_team_game(spark.createDataFrame(rows, schema)).collect()}
    assert [(r.team_name, r.team_points, r.game_won, r.point_diff) for r in (found[10], found[20])] == [("Reds", 90, 1, 2), ("Blues", 88, 0, 2)]


def test_bound_queries(spark, small_dir):
    def run(text, **values):
        return report_plans.run_bound_query(spark, small_dir, text, values)

    team = run("SELECT home_team_full_name AS t FROM past_games LIMIT 1").first().t
    text = "WITH g AS (SELECT * FROM past_games) SELECT * FROM g WHERE home_team_full_name = :team -- by name"
    assert run(text, team=team).count() > 0
    assert run(text, team="x' OR 'a' = 'a").count() == 0
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2021)]" in run(
        "SELECT id FROM past_games WHERE season = :season", season=2021
    )._jdf.queryExecution().toString()
    with pytest.raises(PySparkException):
        run(text)
    with pytest.raises(PySparkException):
        run("DROP VIEW past_games")
