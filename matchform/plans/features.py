"""Feature jobs: from stored box scores and advanced stats to team features and matchups.

Each job takes a session and the folder of stored tables and returns a lazy
DataFrame. Derived frames read by several branches (team games) are
checkpointed once to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.ratings import INITIAL_RATING
from matchform.operators import boxscores, matchup, players, ratings, rollup, timeseries, venues
from matchform.operators.model import ordered_positions
from matchform.session import broadcast_if_small, joins_in_place, materialize, work_dir
from matchform.sources.sinks import truncate_load
from matchform.sources.tables import DataSet

# Columns of the stored current-team table (one row per team).
TEAM_SNAPSHOT_COLUMNS = [
    "game_id", "date", "season", "team_id", "team_name", "is_home_game", "game_postseason", "game_won",
    "win_streak", "team_elo", "opponent_elo", "season_elo", "opponent_season_elo", "time_in_season",
]

# What labels, splits and ratings need of a team's row.
RESULT_COLUMNS = ["game_id", "date", "season", "team_id", "is_home_game", "game_won"]


def player_game_rows(spark: SparkSession, data_dir: str, before=None, players_only: DataFrame | None = None) -> DataFrame:
    """Wide player-game rows (every column later steps use), of games dated before ``before`` if given.

    ``players_only`` (player_id) restricts both tables to some players before any other step.
    """
    ds = DataSet(spark, data_dir)
    box, advanced = ds.box_scores, ds.advanced_stats
    if before is not None:
        box, advanced = box.where(F.col("date") < F.lit(before)), advanced.where(F.col("game_date") < F.lit(before))
    if players_only is not None:
        chosen = broadcast_if_small(players_only)
        box, advanced = (t.join(chosen, "player_id", "left_semi") for t in (box, advanced))
    return players.build_player_game(box, advanced)


def team_game_rows(spark: SparkSession, data_dir: str, keep: bool = True, before=None) -> DataFrame:
    """Team-game rows plus ``team_absent_impact``, checkpointed when ``keep``; of games before ``before`` if given."""
    tg = rollup.aggregate_team_game(player_game_rows(spark, data_dir, before))
    if not keep:
        return tg
    with joins_in_place(spark):
        return materialize(tg)


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who played whom and won, checkpointed; form, importance and statistics are never computed for it."""
    with joins_in_place(spark):
        return materialize(team_game_rows(spark, data_dir, keep=False).select(*RESULT_COLUMNS))


def team_feature_rows(
    spark: SparkSession, data_dir: str, elo_mode: str = "per_game", team_game: DataFrame | None = None
) -> DataFrame:
    """Team-game rows with every per-team feature; ``team_game`` reuses rows the caller holds."""
    ds = DataSet(spark, data_dir)
    tg = team_game if team_game is not None else team_game_rows(spark, data_dir)
    return matchup.build_team_features(tg, ds.games, ds.city_aliases, ds.city_coords, elo_mode)


# --- box-score level -------------------------------------------------------------------------


def clock_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored box-score row with its clock text and numeric minutes."""
    return boxscores.clock_minutes(DataSet(spark, data_dir).box_scores)


def clean_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box scores with repeated deliveries removed, blank text NULL and minutes numeric."""
    return boxscores.clean_box_scores(DataSet(spark, data_dir).box_scores)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxscores.with_minutes(boxscores.distinct_lines(DataSet(spark, data_dir).box_scores))


def flag_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-minute lines of regular rotation players (season mean above 5) marked as absences."""
    flagged = boxscores.flag_absences(_lines(spark, data_dir))
    return flagged.select("date", "season", "player_id", "minutes", "season_mean_minutes", "is_absent")


def absence_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absence flags that rest on games played later."""
    return boxscores.absence_hindsight(boxscores.flag_absences(_lines(spark, data_dir)))


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of games that a regular player missed in a row, and the return."""
    return boxscores.absence_spells(boxscores.flag_absences(_lines(spark, data_dir)))


def season_mean_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and mean minutes per player and season, zero-minute games included."""
    return boxscores.season_mean_minutes(_lines(spark, data_dir))


# --- player level ----------------------------------------------------------------------------


def player_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned player-game rows with absence flag, recovered ids and zero-filled metrics."""
    return player_game_rows(spark, data_dir).select(*players.PLAYER_GAME_COLUMNS)


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's trailing 15-game means of minutes, pie, usage, net rating and points."""
    return players.rolling_form(player_game_rows(spark, data_dir))


def player_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A player's importance going into each game: a weighted sum of trailing form."""
    return player_game_rows(spark, data_dir).select("date", "player_id", "game_id", "player_importance")


def absence_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent regular players and their summed importance, per team and game."""
    return players.absence_impact(player_game_rows(spark, data_dir))


# --- team level ------------------------------------------------------------------------------


def team_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team and game with results, totals and averaged rates."""
    return rollup.roll_up_team_game(player_game_rows(spark, data_dir))


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each team's previous game of the season."""
    tg = team_game_rows(spark, data_dir, keep=False)
    return timeseries.add_rest_days(tg).select("game_id", "team_id", "date", "days_since_last_game")


def win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed streak going into each game, counted one short."""
    tg = team_game_rows(spark, data_dir, keep=False)
    return timeseries.add_win_streak(tg).select("game_id", "team_id", "date", "win_streak")


def season_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days into the season (from the season's first game of any team), plus one."""
    tg = team_game_rows(spark, data_dir, keep=False)
    return timeseries.add_season_day(tg).select("game_id", "team_id", "season", "season_start", "time_in_season")


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 15-game means of the 35 per-game team aggregates."""
    tg = team_game_rows(spark, data_dir, keep=False)
    return timeseries.add_team_rolling(tg).select("game_id", "team_id", *matchup.ROLLING)


def elo_pre_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time and season Elo ratings before each game, one update per game."""
    return ratings.elo_pre_game(team_results(spark, data_dir))


def elo_replay_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings replayed once per team row, as first built (each game applied twice)."""
    return ratings.elo_replay_per_row(team_results(spark, data_dir))


def game_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """City of each team game, from the games snapshot or imputed."""
    ds = DataSet(spark, data_dir)
    tg = team_game_rows(spark, data_dir)
    return venues.add_game_venue(tg, ds.games, ds.city_aliases).select("game_id", "team_id", "is_home_game", "game_city")


def travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles travelled from the previous game's city within the season."""
    ds = DataSet(spark, data_dir)
    tg = team_game_rows(spark, data_dir)
    v = venues.add_game_venue(tg, ds.games, ds.city_aliases)
    return venues.add_travel_distance(v, ds.city_coords).select("game_id", "team_id", "date", "travel_distance")


def city_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ellipsoidal miles between every pair of known cities."""
    return venues.city_distances(DataSet(spark, data_dir).city_coords)


def unmapped_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game cities without coordinates, with their game counts."""
    ds = DataSet(spark, data_dir)
    return venues.unmapped_venues(ds.games, ds.city_aliases, ds.city_coords)


def team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-team feature of each team game in one wide row."""
    return team_feature_rows(spark, data_dir)


def paired_rows(team_game: DataFrame) -> DataFrame:
    """Home and away team-game rows side by side, one row per game with one of each."""
    return matchup.pair_sides(team_game, ["date", "season"])


def pair_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per played game with both sides' team rows and the home-win label."""
    paired = paired_rows(team_game_rows(spark, data_dir, keep=False))
    return paired.select(
        "game_id", "date", "season", "home_team_id", "away_team_id", "home_team_name", "away_team_name",
        "home_team_points", "away_team_points", "home_absent_players", "away_absent_players", "home_team_won",
    )


def recent_form_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' rest, streak and trailing scoring form going into each game."""
    tg = team_game_rows(spark, data_dir, keep=False)
    tf = timeseries.add_rest_days(timeseries.add_win_streak(timeseries.add_team_rolling(tg)))
    tf = tf.select(
        "game_id", "team_id", "date", "is_home_game", "days_since_last_game", "win_streak",
        "team_points_rolling15", "point_diff_rolling15",
    )
    paired = matchup.pair_sides(tf, ["date"])
    return paired.select(
        "game_id", "date", "home_team_id", "away_team_id",
        "home_days_since_last_game", "away_days_since_last_game", "home_win_streak", "away_win_streak",
        "home_team_points_rolling15", "away_team_points_rolling15",
        "home_point_diff_rolling15", "away_point_diff_rolling15",
    )


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table: one row per played game, both sides' features, home-win label."""
    return matchup.matchup_features(team_feature_rows(spark, data_dir))


def collapse_equal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side-by-side team features with every always-equal home/away pair merged."""
    paired = matchup.pair_sides(team_feature_rows(spark, data_dir))
    with joins_in_place(spark):  # kept as pairs, since they are read once to compare and once to return
        paired = materialize(paired)
    return matchup.collapse_equal_columns(paired)


def team_snapshot_rows(team_features_df: DataFrame) -> DataFrame:
    """Each team's row from its latest played game (ratings as stored on that row)."""
    played = team_features_df.where(F.col("game_won").isNotNull())
    latest = played.groupBy("team_id").agg(
        F.max_by(F.struct(*TEAM_SNAPSHOT_COLUMNS), F.struct("date", "game_id")).alias("row")
    )
    return latest.select("row.*").select(*TEAM_SNAPSHOT_COLUMNS)


def team_snapshot(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write each team's latest feature row as the current team table and return it."""
    tg = team_game_rows(spark, data_dir)
    tf = timeseries.add_season_day(timeseries.add_win_streak(tg))
    tf = tf.join(ratings.pre_game_ratings(tg), ["game_id", "team_id"], "left")
    rows = team_snapshot_rows(tf)
    path = target or f"{work_dir(spark, 'team_snapshot')}/team_features"
    return truncate_load(rows, path, TEAM_SNAPSHOT_SCHEMA_DDL)


TEAM_SNAPSHOT_SCHEMA_DDL = (
    "game_id BIGINT, date DATE, season INT, team_id BIGINT, team_name STRING, is_home_game BOOLEAN, "
    "game_postseason INT, game_won INT, win_streak INT, team_elo DOUBLE, opponent_elo DOUBLE, "
    "season_elo DOUBLE, opponent_season_elo DOUBLE, time_in_season INT"
)


def rating_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table of current season Elo ratings, in team id order."""
    tg = team_game_rows(spark, data_dir)
    tf = tg.join(ratings.pre_game_ratings(tg), ["game_id", "team_id"], "left")
    tf = timeseries.add_season_day(timeseries.add_win_streak(tf))
    snap = team_snapshot_rows(tf)
    return ordered_positions(snap, ["team_id"]).select(
        (F.col("_pos") + 1).cast("int").alias("position"), "season", "team_id", "team_name", "season_elo"
    )


def team_ratings_current(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every team's current all-time and season rating, folded forward from stored ratings.

    A team whose games all lack an opponent's row has the initial ratings and no rated game.
    """
    tg = team_results(spark, data_dir)
    path = store or f"{work_dir(spark, 'ratings')}/ratings"
    state = ratings.RatingStore(spark, path).update(tg).withColumnRenamed("season", "_rated")
    teams = tg.where("game_won IS NOT NULL").groupBy("team_id").agg(F.max("season").alias("season"))
    start = F.lit(INITIAL_RATING)
    return teams.join(state, "team_id", "left").select(
        "team_id", "season", F.coalesce("elo", start).alias("elo"),
        F.when(F.col("_rated") == F.col("season"), F.col("season_elo")).otherwise(start).alias("season_elo"),
        F.coalesce("games_rated", F.lit(0)).cast("long").alias("games_rated"),
    )
