"""Hand-worked standings, weekly accuracy of picks and player form; all teams and games are made up."""

from __future__ import annotations

import datetime as dt

from matchform.operators import players, reports


def test_season_standings(spark):
    day = dt.date(2023, 11, 1)
    rows = [  # 100-90, 95-99, 88-88, and a game without scores
        (2023, 7, "Old Name", day, 1, 1, 10),
        (2023, 7, "New Name", day, 2, 0, 4),
        (2023, 7, None, day, 3, 0, 0),
        (2023, 7, "New Name", day, 4, 0, None),
    ]
    schema = "season int, team_id long, team_name string, date date, game_id long, game_won int, point_diff int"
    found = reports.season_standings(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(2023, 7, "New Name", 3, 1, 2, 1 / 3, 6)]


def test_prediction_accuracy_by_week(spark):
    scores = "id long, status string, home_team_score int, visitor_team_score int"
    games = spark.createDataFrame([(1, "Final", 90, 80), (2, "Final", 70, 80), (3, "20:00", 0, 0)], scores)
    past = spark.createDataFrame([(3, "Final", 90, 80), (4, "Final", 80, 80), (1, "Final", 0, 99)], scores)
    monday, sunday = dt.date(2024, 1, 8), dt.date(2024, 1, 14)
    picks = [(1, monday, "A", "B", "A"), (2, sunday, "A", "C", None), (3, monday, "A", "B", "A"), (4, dt.date(2024, 1, 7), "B", "C", "Tie")]
    picks = spark.createDataFrame(picks, "game_id long, date date, home_team string, away_team string, predicted_winner string")
    found = {tuple(r) for r in reports.prediction_accuracy_by_week(picks, games, past).collect()}
    first = dt.date(2024, 1, 1)
    assert found == {
        (monday, "All", 2, 1, 0.5), (monday, "A", 2, 1, 0.5), (monday, "B", 1, 1, 1.0), (monday, "C", 1, 0, 0.0),
        (first, "All", 1, 1, 1.0), (first, "B", 1, 1, 1.0), (first, "C", 1, 1, 1.0),
    }


def test_current_form(spark):
    start = dt.date(2024, 1, 1)
    lines = [(1, start + dt.timedelta(i), i, float(i), 0.5 if i % 2 else None, 10.0, 2.0, i) for i in range(17)]
    lines = spark.createDataFrame(
        lines, "player_id long, date date, game_id long, minutes double, pie double, usage_percentage double, net_rating double, pts int"
    )
    roster = spark.createDataFrame(
        [(1, "A", "B", 5, "Team"), (2, "C", "D", None, None)], "id long, first_name string, last_name string, team_id long, team_full_name string"
    )
    hurt = spark.createDataFrame([(2,), (2,)], "player_id long")
    one, two = players.current_form(lines, roster, hurt).orderBy("player_id").collect()
    assert tuple(one)[5:13] == (False, 15, dt.date(2024, 1, 17), 9.0, 0.5, 10.0, 2.0, 9.0)
    assert abs(one.player_importance - (0.4 * 9 + 0.2 * 0.5 + 0.15 * 10 + 0.15 * 2 + 0.1 * 9)) < 1e-12
    assert tuple(two)[5:] == (True, 0, None, *[None] * 6)
