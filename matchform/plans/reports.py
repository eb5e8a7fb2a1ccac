"""Report jobs for the dashboard: team list, impact players, injuries, prediction pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import boxscores, players, reports, venues
from matchform.plans import features
from matchform.sources.sinks import VersionedTable
from matchform.sources.tables import DataSet, bound_query

DEFAULT_AS_OF = "2024-01-15"


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical list of the team names of the games snapshot."""
    return reports.distinct_teams(DataSet(spark, data_dir).games)


def prediction_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct stored picks per week, overall and per team."""
    ds = DataSet(spark, data_dir)
    return reports.prediction_accuracy_by_week(ds.table("predictions"), ds.games, ds.table("past_games"))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and point differential of every team in every season."""
    return reports.season_standings(features.team_game(spark, data_dir))


def player_form_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every roster player's trailing form and importance as of a day, with an injury mark."""
    ds, day = DataSet(spark, data_dir), F.lit(as_of).cast("date")
    lines = players.played_or_missed(ds.box_scores.where(F.col("date") < day), ds.advanced_stats.where(F.col("game_date") < day))
    return players.current_form(lines, ds.active_players, ds.player_injuries)


def results_without_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an absence costs: each team's results with a regular player and without, per season."""
    return players.results_without_player(features.player_game_rows(spark, data_dir))


def recent_player_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean impact estimate per player and team over the latest two seasons."""
    return reports.recent_player_pie(DataSet(spark, data_dir).advanced_stats)


def high_impact_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each player is among the three best by recent mean impact on any team."""
    return reports.high_impact_players(reports.recent_player_pie(DataSet(spark, data_dir).advanced_stats))


def injury_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured roster players with team, status, expected return and high-impact flag."""
    ds = DataSet(spark, data_dir)
    impact = reports.high_impact_players(reports.recent_player_pie(ds.advanced_stats))
    return reports.injury_report(ds.player_injuries, ds.active_players, impact)


def upsert_into(spark: SparkSession, table_path: str, updates: DataFrame, key: str = "game_id") -> DataFrame:
    """Merge ``updates`` into the versioned table at ``table_path``; repeated update keys are an error."""
    if not reports.duplicate_keys(updates, key).isEmpty():
        raise ValueError(f"updates repeat {key} values")
    table = VersionedTable(spark, table_path)
    stored = table.current()
    merged = updates if stored is None else reports.upsert(stored, updates.select(*stored.columns), key)
    return table.commit(merged)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game sides whose player points don't add up to the final score, to fetch their box scores again."""
    return boxscores.score_reconciliation(DataSet(spark, data_dir).box_scores)


def schedule_strain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles travelled and games on consecutive days, per team and season, from the listed games."""
    ds = DataSet(spark, data_dir)
    past = ds.past_games.join(ds.games.select("id"), "id", "left_anti")
    return venues.schedule_strain(ds.games.unionByName(past), ds.city_aliases, ds.city_coords)


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected final wins of every team this season."""
    return reports.season_projection(DataSet(spark, data_dir).games, features.team_ratings_current(spark, data_dir))


#: Games of a kind within a range of dates.
GAMES_BETWEEN = """
SELECT id AS game_id, date, home_team_full_name AS home_team, visitor_team_full_name AS away_team,
       home_team_score, visitor_team_score
FROM past_games WHERE postseason = :postseason AND date >= :from_date AND date < :end_date
"""


def run_bound_query(spark: SparkSession, data_dir: str, text: str = GAMES_BETWEEN, values: dict | None = None) -> DataFrame:
    """Answer a query given as SQL text with named values; by default the postseason games of 2022."""
    if values is None and text == GAMES_BETWEEN:
        values = {"postseason": True, "from_date": dt.date(2022, 1, 1), "end_date": dt.date(2023, 1, 1)}
    return bound_query(spark, data_dir, text, values or {})
