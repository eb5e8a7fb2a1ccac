"""The report of coming games numbers its rows in order without gathering them in one task."""

from __future__ import annotations

import datetime as dt

from matchform.operators.reports import upcoming_report


def test_positions_of_coming_games(spark):
    day = dt.date(2024, 1, 1)
    games = [(i, day + dt.timedelta(i * 7 % 9), f"home {i % 5}", f"away {i % 3}", "home") for i in range(60)]
    frame = spark.createDataFrame(games, "game_id long, date date, home_team string, away_team string, predicted_winner string")
    report = upcoming_report(frame, day)
    want = sorted((d, h, a, i) for i, d, h, a, _ in games if d <= day + dt.timedelta(6))
    rows = sorted(report.collect(), key=lambda r: r.position)
    assert [(r.position, r.date, r.home_team, r.away_team, r.game_id) for r in rows] == [(k + 1, *w) for k, w in enumerate(want)]
    assert "windowspecdefinition(date" not in report._jdf.queryExecution().analyzed().toString()
