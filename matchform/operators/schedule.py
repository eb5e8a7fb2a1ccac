"""Upcoming games: the schedule to score, team ids, injury load and placeholder team rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 7


def _as_date(value):
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def upcoming_schedule(games: DataFrame, as_of, days: int = HORIZON_DAYS) -> DataFrame:
    """Games dated from ``as_of`` up to, not including, ``as_of + days``, whatever their status."""
    start = _as_date(as_of)
    rows = games.where((F.col("date") >= start) & (F.col("date") < F.date_add(start, days)))
    return rows.select(
        F.col("id").alias("game_id"), "date", "season",
        F.col("home_team_full_name").alias("home_team"),
        F.col("visitor_team_full_name").alias("away_team"),
        F.col("home_team_city").alias("game_city"),
        F.col("postseason").alias("game_postseason"),
    )


def schedule_sides(schedule: DataFrame) -> DataFrame:
    """Each scheduled game as a home row and an away row (side, team_name)."""
    return schedule.select(
        "game_id", "date", "season", "game_city", "game_postseason",
        F.inline(
            F.array(
                F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team_name")),
                F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team_name")),
            )
        ),
    )


def resolve_team_ids(sides: DataFrame, team_game: DataFrame) -> DataFrame:
    """Add ``team_id``: the id the played history uses for (team_name, season), smallest if several."""
    known = team_game.groupBy("team_name", "season").agg(F.min("team_id").alias("team_id"))
    return sides.join(known, ["team_name", "season"], "left")


def injured_team_load(players: DataFrame, injuries: DataFrame, player_game: DataFrame) -> DataFrame:
    """Per team: injured roster players, and the summed latest importance of injured players.

    The count groups by the roster team; the impact by the team of each injured
    player's latest player-game row (NULL importance as 0). Injury status and
    return date are not considered. ``injured_impact_int`` truncates toward zero.
    """
    injured_ids = injuries.select("player_id").distinct()
    roster = players.join(injured_ids, players["id"] == injured_ids["player_id"], "left_semi")
    counts = roster.where(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("injured_count")
    )
    roster_ids = roster.select(F.col("id").alias("player_id"))
    history = player_game.join(roster_ids, "player_id", "left_semi")
    latest = history.groupBy("player_id").agg(
        F.max_by(F.struct("team_id", "player_importance"), F.struct("date", "game_id")).alias("_last")
    )
    impact = (
        latest.select(F.col("_last.team_id").alias("team_id"), F.col("_last.player_importance").alias("_imp"))
        .where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.sum(F.coalesce(F.col("_imp"), F.lit(0.0))).alias("injured_impact"))
    )
    both = counts.join(impact, "team_id", "full")
    return both.select(
        "team_id",
        F.coalesce(F.col("injured_count"), F.lit(0)).cast("bigint").alias("injured_count"),
        F.coalesce(F.col("injured_impact"), F.lit(0.0)).alias("injured_impact"),
        F.coalesce(F.col("injured_impact"), F.lit(0.0)).cast("int").alias("injured_impact_int"),
    )


def placeholder_team_rows(sides: DataFrame, load: DataFrame, truncate: bool = True) -> DataFrame:
    """Team-game rows for scheduled games, with injuries standing in for absences.

    Results and box-score measures are NULL; ``absent_players`` is the injured
    count and ``team_absent_impact`` the injured impact (truncated toward zero
    when ``truncate``), both 0 for teams without injuries. Sides whose team id
    cannot be resolved are left out.
    """
    impact = F.col("injured_impact_int") if truncate else F.col("injured_impact")
    rows = sides.where(F.col("team_id").isNotNull()).join(
        load.select("team_id", "injured_count", impact.alias("_impact")), "team_id", "left"
    )
    return rows.select(
        "game_id", "date", "season", "team_id", "team_name",
        (F.col("side") == "home").alias("is_home_game"),
        F.col("game_postseason").cast("int").alias("game_postseason"),
        F.lit(None).cast("int").alias("game_won"),
        F.coalesce(F.col("injured_count"), F.lit(0)).cast("bigint").alias("absent_players"),
        F.coalesce(F.col("_impact"), F.lit(0)).cast("double").alias("team_absent_impact"),
    )
