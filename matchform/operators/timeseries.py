"""Per-team time-series features: rest, streak, season day and trailing means.

Windows partition by team (or team and season) and order by (date, game_id),
so a team's history is one sorted run; a team plays a bounded schedule, which
bounds every window partition. Apply team-wide windows before (team, season)
ones and they share the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.players import trailing_mean_columns
from matchform.operators.rollup import ROLLED_COLUMNS

ORDER = ("date", "game_id")


def add_rest_days(team_game: DataFrame, team: str = "team_id") -> DataFrame:
    """``days_since_last_game`` within (team, season); NULL on a team's first game of the season."""
    w = Window.partitionBy(team, "season").orderBy(*ORDER)
    return team_game.withColumn(
        "days_since_last_game", F.datediff(F.col("date"), F.lag("date").over(w)).cast("int")
    )


def add_win_streak(team_game: DataFrame, team: str = "team_id", start: int = 0) -> DataFrame:
    """``win_streak`` going into each game, across seasons.

    With r the previous game's result (+1 win, -1 loss) and k the length of the
    run of equal results ending at that game, the streak is r * (k - 1 + start).
    ``start=0`` counts one short (after two straight wins it is 1); ``start=1``
    gives the usual count. NULL on the first game or after an unknown result.
    Runs are found as gaps and islands: a running count of result changes
    numbers the runs, and a row number within each run gives its length.
    """
    w = Window.partitionBy(team).orderBy(*ORDER)
    result = F.col("game_won")
    prev = F.lag(result).over(w)
    changed = F.when(prev.isNull() & result.isNull(), F.lit(1)).when(
        result.eqNullSafe(prev), F.lit(0)
    ).otherwise(F.lit(1))
    runs = team_game.withColumn("_chg", changed).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    run_w = Window.partitionBy(team, "_run").orderBy(*ORDER)
    runs = runs.withColumn("_len", F.row_number().over(run_w))
    sign = F.when(result == 1, F.lit(1)).when(result == 0, F.lit(-1))
    runs = runs.withColumn("_streak_after", sign * (F.col("_len") - F.lit(1) + F.lit(start)))
    return runs.withColumn("win_streak", F.lag("_streak_after").over(w).cast("int")).drop(
        "_chg", "_run", "_len", "_streak_after"
    )


def season_starts(team_game: DataFrame) -> DataFrame:
    """Earliest date of each season across all teams (one row per season)."""
    return team_game.groupBy("season").agg(F.min("date").alias("season_start"))


def add_season_day(team_game: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``season_start`` and ``time_in_season`` (days since the season's first game, plus 1).

    Season starts come from ``source`` when given (the plain team-game rows, so
    that a wide feature plan is not computed twice), else from ``team_game``.
    The per-season table has one row per season, a bound independent of the
    data volume, so it is broadcast.
    """
    starts = F.broadcast(season_starts(source if source is not None else team_game))
    return team_game.join(starts, "season", "left").withColumn(
        "time_in_season", (F.datediff(F.col("date"), F.col("season_start")) + F.lit(1)).cast("int")
    )


def add_team_rolling(team_game: DataFrame, team: str = "team_id", n: int = 15) -> DataFrame:
    """Trailing n-game means of the 35 per-game aggregates, across seasons."""
    return trailing_mean_columns(team_game, team, ROLLED_COLUMNS, n=n, order=ORDER)
