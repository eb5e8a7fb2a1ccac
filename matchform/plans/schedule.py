"""Schedule jobs: the games to score, their team ids and the teams' injury load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import rollup
from matchform.operators import schedule as sched
from matchform.plans import features as fp
from matchform.sources.tables import DataSet

DEFAULT_AS_OF = "2024-01-15"


def upcoming_schedule(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Games dated from today up to, not including, seven days ahead."""
    return sched.upcoming_schedule(DataSet(spark, data_dir).games, as_of)


def upcoming_team_ids(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each upcoming game's two sides resolved to the team ids of the played history."""
    sides = sched.schedule_sides(upcoming_schedule(spark, data_dir, as_of))
    tg = rollup.aggregate_team_game(fp.player_game_rows(spark, data_dir))
    return sched.resolve_team_ids(sides, tg).select("game_id", "side", "team_name", "season", "team_id")


def injured_team_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, injured roster players and their summed latest importance."""
    ds = DataSet(spark, data_dir)
    injured = ds.player_injuries.select("player_id").distinct()
    history = fp.player_game_rows(spark, data_dir, players_only=injured)
    return sched.injured_team_load(ds.active_players, ds.player_injuries, history)
