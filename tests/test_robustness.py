"""Odd inputs, interrupted writes and unusual session settings. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchform.functions.dates import local_date
from matchform.functions.geo import vincenty_miles
from matchform.functions.text import normalized_label
from matchform.operators import model
from matchform.plans import model as model_jobs
from matchform.plans import schedule


def test_distance_of_almost_opposite_points():
    # published solutions in metres
    for lon, meters in ((179.5, 19936288.579), (179.7, 19944127.421)):
        assert vincenty_miles([0.0], [0.0], [0.5], [lon])[0] == pytest.approx(meters / 1609.344, abs=1e-5)
    # from pole to pole, and the same half meridian from one point of the equator to its opposite
    half_meridian = 20003931.4586 / 1609.344
    assert vincenty_miles([90.0], [0.0], [-90.0], [0.0])[0] == pytest.approx(half_meridian, abs=1e-4)
    assert vincenty_miles([0.0], [0.0], [0.0], [180.0])[0] == pytest.approx(half_meridian, abs=1e-4)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_local_date_in_any_session(spark, zone):
    micros = int(dt.datetime(2024, 1, 15, 4, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    frame = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = frame.select(local_date(F.col("t")).alias("ny"), local_date(F.col("t"), "UTC").alias("utc")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.ny, row.utc) == (dt.date(2024, 1, 14), dt.date(2024, 1, 15))


def test_white_space_around_labels(spark):
    frame = spark.createDataFrame([("\tHome ",), (" AWAY\n",), (None,)], "side string")
    assert [r[0] for r in frame.select(normalized_label(F.col("side"))).collect()] == ["home", "away", None]


def test_fit_does_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("game_id"), (F.xxhash64("id") % 1000 / 1000).alias("x"),
        ((F.xxhash64("id") % 1000 + F.xxhash64("id", F.lit(1)) % 700) > 0).alias("home_team_won"),
    )
    settings = {"trees": 4, "max_depth": 3, "row_sampling": 0.8}
    scores = []
    for arrival in (rows.repartition(3), rows.orderBy(F.desc("x")).coalesce(2)):
        fitted = model.train_model(arrival, settings, ["x"])
        scores.append([r[0] for r in model.score(fitted, rows).orderBy("game_id").select("probability").collect()])
    assert scores[0] == scores[1]


def test_upcoming_games_inside_the_stored_history(spark, small_dir):
    as_of = dt.date(2024, 1, 8)
    games = schedule.upcoming_team_ids(spark, small_dir, as_of).groupBy("game_id").agg(F.count("team_id").alias("n"))
    known = {r.game_id for r in games.where("n = 2").collect()}
    assert known and {r.game_id for r in model_jobs.upcoming_features(spark, small_dir, as_of).collect()} == known
