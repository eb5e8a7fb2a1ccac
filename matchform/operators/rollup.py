"""Roll player-game rows up to one row per team and game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.text import flag_is_true

# Summed box-score counts: (player_game column, team_game column).
SUMMED_COUNTS = [
    ("pts", "pts"), ("fgm", "field_goals_made"), ("fga", "field_goals_attempted"),
    ("fg3m", "three_pointers_made"), ("fg3a", "three_pointers_attempted"),
    ("ftm", "free_throws_made"), ("fta", "free_throws_attempted"),
    ("oreb", "oreb"), ("dreb", "dreb"), ("reb", "reb"), ("ast", "ast"), ("stl", "stl"),
    ("blk", "blk"), ("turnover", "turnover"), ("pf", "pf"),
]
# Shooting rates averaged with minutes as weights: (player_game column, team_game column).
MINUTE_WEIGHTED = [
    ("fg_pct", "field_goal_percentage"), ("fg3_pct", "three_point_percentage"),
    ("ft_pct", "free_throw_percentage"),
    ("effective_field_goal_percentage", "effective_field_goal_percentage"),
    ("true_shooting_percentage", "true_shooting_percentage"),
]
# Rate metrics averaged plainly over the players that have a value.
PLAIN_MEANS = [
    "pace", "assist_percentage", "assist_ratio", "assist_to_turnover", "offensive_rating",
    "defensive_rating", "net_rating", "offensive_rebound_percentage",
    "defensive_rebound_percentage", "rebound_percentage", "turnover_ratio", "usage_percentage",
]

TEAM_GAME_COLUMNS = (
    ["game_id", "date", "season", "team_id", "team_name", "is_home_game", "game_postseason",
     "game_won", "team_points", "point_diff", "minutes", "pts", "pie"]
    + [t for _, t in SUMMED_COUNTS if t != "pts"]
    + ["absent_players"]
    + [t for _, t in MINUTE_WEIGHTED]
    + PLAIN_MEANS
)

# The 35 per-game aggregates that feed trailing means.
ROLLED_COLUMNS = (
    ["pts", "pie"] + [t for _, t in SUMMED_COUNTS if t != "pts"]
    + [t for _, t in MINUTE_WEIGHTED] + PLAIN_MEANS + ["team_points", "point_diff"]
)


# The columns that identify a game in box-score rows.
GAME_KEYS = ["date", "home_team_id", "visitor_team_id"]


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0))


def roll_up_team_game(player_game: DataFrame) -> DataFrame:
    """One 45-column row per (game_id, team_id); see :func:`aggregate_team_game`."""
    return aggregate_team_game(player_game).select(*TEAM_GAME_COLUMNS)


def aggregate_team_game(player_game: DataFrame) -> DataFrame:
    """One 45-column row per (game_id, team_id) with results, totals and averaged rates.

    Rows without a game or team id are left out. Sums treat NULL as 0; the
    shooting rates are minute-weighted (a missing value keeps its minutes in the
    denominator, zero total minutes give NULL); the other rates are plain means
    of the values present. The aggregate is partial on the map side, so a
    crowded game never reaches one task whole. The postseason flag is settled
    per game across both teams' rows.

    A game id belongs to one (date, home team, visitor team), so grouping on
    those too changes no group, and the roll-up and the per-game window reuse
    the partitioning of the game id recovery instead of shuffling twice more.

    The same pass also yields ``team_absent_impact``: the summed importance of
    absentees whose advanced row supplied both ids (see
    :func:`matchform.operators.players.absence_impact`).
    """
    keyed = player_game.where(F.col("game_id").isNotNull() & F.col("team_id").isNotNull())
    minutes = F.col("minutes")
    aggs = [
        F.min("season").alias("season"),
        F.min("home_team").alias("_home_name"),
        F.min("visitor_team").alias("_visitor_name"),
        F.min("home_score").alias("_home_score"),
        F.min("visitor_score").alias("_visitor_score"),
        F.max(flag_is_true(F.col("game_postseason"))).alias("_post"),
        _zero_if_null(F.sum(minutes)).cast("double").alias("minutes"),
        _zero_if_null(F.sum("pie")).cast("double").alias("pie"),
        F.count_if(F.col("is_absent")).alias("absent_players"),
        F.sum(minutes).alias("_minutes_total"),
        F.coalesce(
            F.sum(F.when(F.col("is_absent") & F.col("joined_ids"), F.col("player_importance"))), F.lit(0.0)
        ).alias("team_absent_impact"),
    ]
    aggs += [_zero_if_null(F.sum(src)).cast("bigint").alias(dst) for src, dst in SUMMED_COUNTS]
    aggs += [_zero_if_null(F.sum(F.col(src) * minutes)).alias(f"_w_{dst}") for src, dst in MINUTE_WEIGHTED]
    aggs += [F.avg(m).alias(m) for m in PLAIN_MEANS]
    grouped = keyed.groupBy(*GAME_KEYS, "game_id", "team_id").agg(*aggs)

    # a score or name that all rows of one team lack comes from the other team's
    game = Window.partitionBy(*GAME_KEYS)
    header = ["_home_name", "_visitor_name", "_home_score", "_visitor_score"]
    grouped = grouped.withColumns({c: F.min(c).over(game) for c in header})
    is_home = F.col("team_id") == F.col("home_team_id")
    own = F.when(is_home, F.col("_home_score")).otherwise(F.col("_visitor_score"))
    other = F.when(is_home, F.col("_visitor_score")).otherwise(F.col("_home_score"))
    out = grouped.withColumns(
        {
            "is_home_game": is_home,
            "team_name": F.when(is_home, F.col("_home_name")).otherwise(F.col("_visitor_name")),
            "team_points": own,
            "game_won": F.when(own > other, F.lit(1)).otherwise(F.lit(0)),
            "point_diff": F.abs(F.col("_home_score") - F.col("_visitor_score")),
            "game_postseason": F.max("_post").over(game).cast("int"),
        }
    )
    out = out.withColumns(
        {
            dst: F.when(F.col("_minutes_total") != 0, F.col(f"_w_{dst}") / F.col("_minutes_total"))
            for _, dst in MINUTE_WEIGHTED
        }
    )
    return out.select(*TEAM_GAME_COLUMNS, "team_absent_impact")
