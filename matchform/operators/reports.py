"""Dashboard reports: predictions ahead and behind, injuries, impact players, team lists, upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.ratings import INITIAL_RATING, elo_expected
from matchform.functions.text import nan_to_null
from matchform.operators.model import ordered_positions
from matchform.session import broadcast_if_small

PREDICTION_COLUMNS = [
    "game_id", "date", "season", "home_team", "away_team", "game_city", "game_postseason",
    "predicted_winner", "prediction_date",
]
# A prediction's fixed facts, never changed by a later prediction of the same game.
PREDICTION_IMMUTABLE = ["game_id", "date", "season", "game_postseason", "game_city"]


def _as_date(value):
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def distinct_teams(games: DataFrame) -> DataFrame:
    """Every team name of the games snapshot, alphabetical (binary order), with its position."""
    names = games.select(F.col("home_team_full_name").alias("team_name")).union(
        games.select(F.col("visitor_team_full_name"))
    )
    teams = names.where(F.col("team_name").isNotNull()).distinct()
    return ordered_positions(teams, ["team_name"]).select((F.col("_pos") + 1).cast("int").alias("position"), "team_name")


def upcoming_report(predictions: DataFrame, as_of, days: int = 6, team: str = "All") -> DataFrame:
    """Predicted winners from ``as_of`` through ``as_of + days`` (both included), optionally for one team."""
    if not 0 <= days <= 6:
        raise ValueError("days must be between 0 and 6")
    start = _as_date(as_of)
    rows = predictions.where((F.col("date") >= start) & (F.col("date") <= F.date_add(start, days)))
    if team != "All":
        rows = rows.where(F.lit(team).isin(F.col("home_team"), F.col("away_team")))
    return ordered_positions(rows, ["date", "home_team", "away_team", "game_id"]).select(
        (F.col("_pos") + 1).cast("int").alias("position"),
        "game_id", "date", "home_team", "away_team", "predicted_winner",
    )


def results_report(predictions: DataFrame, games: DataFrame, as_of) -> DataFrame:
    """Last week's predictions (as_of - 7 through as_of) beside final scores and the actual winner."""
    end = _as_date(as_of)
    final = games.where(F.col("status") == "Final").select(
        F.col("id").alias("game_id"), "home_team_score", "visitor_team_score"
    )
    rows = predictions.join(final, "game_id").where(
        (F.col("date") >= F.date_sub(end, 7)) & (F.col("date") <= end)
    )
    actual = (
        F.when(F.col("home_team_score") > F.col("visitor_team_score"), F.col("home_team"))
        .when(F.col("home_team_score") < F.col("visitor_team_score"), F.col("away_team"))
        .when(F.col("home_team_score") == F.col("visitor_team_score"), F.lit("Tie"))
    )
    out = rows.withColumn("actual_winner", actual)
    return out.select(
        "game_id", "date", "home_team", "away_team", "home_team_score", "visitor_team_score",
        "predicted_winner", "actual_winner",
        F.coalesce(F.col("predicted_winner") == F.col("actual_winner"), F.lit(False)).alias("correct"),
    )


def prediction_accuracy_by_week(predictions: DataFrame, games: DataFrame, past_games: DataFrame) -> DataFrame:
    """Share of correct picks per week (from Monday) and team, and over all games as team 'All'.

    Only finished games count; a game in both lists counts as it is in ``games``. A missing pick is wrong.
    """
    columns = ["id", "status", "home_team_score", "visitor_team_score"]
    known = games.select(columns).union(past_games.join(games, "id", "left_anti").select(columns))
    final = known.where("status = 'Final'").dropDuplicates(["id"]).drop("status")
    margin = F.col("home_team_score") - F.col("visitor_team_score")
    winner = F.when(margin > 0, F.col("home_team")).when(margin < 0, F.col("away_team")).when(margin == 0, F.lit("Tie"))
    graded = predictions.join(final, F.col("game_id") == F.col("id")).where(margin.isNotNull()).select(
        F.date_trunc("week", "date").cast("date").alias("week_start"),
        F.explode(F.array(F.lit("All"), "home_team", "away_team")).alias("team"),
        F.coalesce(F.col("predicted_winner") == winner, F.lit(False)).alias("right"),
    )
    counted = graded.where("team IS NOT NULL").groupBy("week_start", "team").agg(
        F.count("*").alias("games"), F.count_if("right").alias("correct")
    )
    return counted.withColumn("accuracy", F.col("correct") / F.col("games"))


def season_standings(team_game: DataFrame) -> DataFrame:
    """Wins, losses and point differential per season and team; a tie is a loss for both sides."""
    scored = team_game.where("point_diff IS NOT NULL")
    newest = F.when(F.col("team_name").isNotNull(), F.struct("date", "game_id"))
    won = F.col("game_won") == 1
    return scored.groupBy("season", "team_id").agg(
        F.max_by("team_name", newest).alias("team_name"),
        F.count("*").alias("games"),
        F.count_if(won).alias("wins"),
        F.count_if(~won).alias("losses"),
        (F.count_if(won) / F.count("*")).alias("win_share"),
        F.sum(F.when(won, F.col("point_diff")).otherwise(-F.col("point_diff"))).cast("long").alias("point_differential"),
    )


def recent_player_pie(advanced_stats: DataFrame, seasons: int = 2) -> DataFrame:
    """Mean impact estimate per (player_team_id, player) over the latest ``seasons`` seasons.

    A NULL team forms its own group; repeated deliveries count once; NaN is NULL.
    The latest season is a one-row aggregate broadcast to every task.
    """
    latest = F.broadcast(advanced_stats.agg(F.max("game_season").alias("_latest")))
    recent = advanced_stats.crossJoin(latest).where(
        (F.col("game_season") <= F.col("_latest")) & (F.col("game_season") > F.col("_latest") - seasons)
    )
    rows = recent.dropDuplicates(["id"])
    return rows.groupBy("player_team_id", "player_id").agg(
        F.count(F.lit(1)).alias("games"), F.avg(nan_to_null(F.col("pie"))).alias("mean_pie")
    )


def high_impact_players(recent_pie: DataFrame, top: int = 3) -> DataFrame:
    """'Yes' for players ranked in the top ``top`` by mean impact on any team, else 'No'.

    Ranks are dense per team (no shared ranks, ties to the smaller player id);
    NULL means are not ranked. Each team's window holds that team's players only.
    """
    teamed = recent_pie.where(F.col("player_team_id").isNotNull())
    team = Window.partitionBy("player_team_id").orderBy(F.col("mean_pie").desc(), F.col("player_id"))
    ranked = teamed.withColumn(
        "_rank", F.when(F.col("mean_pie").isNotNull(), F.row_number().over(team))
    )
    per_player = ranked.groupBy("player_id").agg(
        F.coalesce(F.bool_or(F.col("_rank") <= top), F.lit(False)).alias("_top")
    )
    return per_player.select(
        "player_id", F.when(F.col("_top"), F.lit("Yes")).otherwise(F.lit("No")).alias("high_impact")
    )


def injury_report(injuries: DataFrame, players: DataFrame, impact: DataFrame) -> DataFrame:
    """Injured roster players with team ('Unknown' if none), status, return and high-impact flag."""
    roster = players.select(F.col("id").alias("player_id"), F.col("team_full_name"))
    rows = injuries.join(roster, "player_id").join(impact, "player_id", "left")
    return rows.select(
        "player_id",
        F.col("player_first_name").alias("first_name"),
        F.col("player_last_name").alias("last_name"),
        F.coalesce(F.col("team_full_name"), F.lit("Unknown")).alias("team"),
        F.col("player_position").alias("position"),
        "status", "return_date",
        F.coalesce(F.col("high_impact"), F.lit("No")).alias("high_impact"),
    )


def upsert(stored: DataFrame, updates: DataFrame, key: str = "game_id", immutable=PREDICTION_IMMUTABLE) -> DataFrame:
    """Merge ``updates`` into ``stored`` by ``key``.

    New keys are inserted; on a match the ``immutable`` columns keep the stored
    value and every other column takes the update's, even NULL. Set-based: one
    full outer join with presence markers, no per-row statements.
    """
    cols = stored.columns
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    u = updates.select(*[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_in_u"))
    joined = s.join(u, s[f"_s_{key}"] == u[f"_u_{key}"], "full")
    out = []
    for c in cols:
        if c in immutable:
            value = F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_u_{c}"))
        else:
            value = F.when(F.col("_in_u"), F.col(f"_u_{c}")).otherwise(F.col(f"_s_{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def duplicate_keys(df: DataFrame, key: str = "game_id") -> DataFrame:
    """Keys that occur more than once (an upsert's updates must have none)."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def season_projection(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Projected final wins per team and season: wins so far plus the chances of winning the games left.

    A game with status 'Final' is played; a tie is a win for neither side. Chances follow from the
    teams' present all-time ratings, which stay as they are; a team without one counts as new.
    """
    elo = broadcast_if_small(ratings.select("team_id", "elo"))
    for side in ("home", "visitor"):
        games = games.join(elo.withColumnsRenamed({"team_id": f"{side}_team_id", "elo": f"_{side}"}), f"{side}_team_id", "left")
    home, visitor = (F.coalesce(f"_{side}", F.lit(INITIAL_RATING)) for side in ("home", "visitor"))
    chance, played = elo_expected(home, visitor), F.coalesce(F.col("status") == "Final", F.lit(False))

    def side(prefix: str, won, chance):
        return F.struct(
            F.col(f"{prefix}_team_id").alias("team_id"), F.col(f"{prefix}_team_full_name").alias("name"),
            F.coalesce(won, F.lit(False)).alias("won"), chance.alias("chance"),
        )

    ahead = F.col("home_team_score") - F.col("visitor_team_score")
    sides = games.select(
        "season", "date", "id", played.alias("played"),
        F.inline(F.array(side("home", ahead > 0, chance), side("visitor", ahead < 0, 1 - chance))),
    )
    wins = F.count_if(F.col("played") & F.col("won"))
    return sides.groupBy("season", "team_id").agg(
        F.max_by("name", F.struct("date", "id")).alias("team_name"),
        F.count_if("played").alias("games_played"),
        wins.alias("wins"),
        F.count_if(~F.col("played")).alias("games_left"),
        (wins + F.coalesce(F.sum(F.when(~F.col("played"), F.col("chance"))), F.lit(0.0))).alias("projected_wins"),
    )
