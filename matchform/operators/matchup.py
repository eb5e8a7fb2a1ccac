"""Team features in one wide row, and home/away pairing into one row per game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.ratings import per_row_ratings, pre_game_ratings
from matchform.operators.rollup import ROLLED_COLUMNS
from matchform.operators.timeseries import add_rest_days, add_season_day, add_team_rolling, add_win_streak
from matchform.operators.venues import add_game_venue, add_travel_distance

ROLLING = [f"{c}_rolling15" for c in ROLLED_COLUMNS]
MODEL_ROLLING = [c for c in ROLLING if c not in ("team_points_rolling15", "point_diff_rolling15")]
# Per-side model inputs, in model order (the side prefix is added in front).
SIDE_FEATURES = [
    "team_win_streak", "team_elo", "opponent_elo", "absent_players", "team_absent_impact",
    "days_since_last_game", "travel_distance",
] + MODEL_ROLLING
SHARED_FEATURES = ["game_postseason", "time_in_season"]
MODEL_FEATURES = SHARED_FEATURES + [f"home_{c}" for c in SIDE_FEATURES] + [f"away_{c}" for c in SIDE_FEATURES]
# Columns that describe the game rather than a side; paired tables keep the home row's value.
SHARED_COLUMNS = ["date", "season", "game_postseason", "game_city", "point_diff", "time_in_season"]


def add_elo(team_game: DataFrame, mode: str = "per_game", source: DataFrame | None = None) -> DataFrame:
    """Join the four Elo columns: ``per_game`` (pre-game, one update per game) or ``per_row`` (replay).

    Ratings are folded from ``source`` when given (the plain team-game rows),
    else from ``team_game`` itself.
    """
    base = source if source is not None else team_game
    if mode == "per_game":
        ratings = pre_game_ratings(base)
    elif mode == "per_row":
        ratings = per_row_ratings(base)
    else:
        raise ValueError(f"unknown Elo mode {mode!r}")
    return team_game.join(ratings, ["game_id", "team_id"], "left")


def build_team_features(
    team_game: DataFrame,
    games: DataFrame,
    aliases: DataFrame,
    coords: DataFrame,
    elo_mode: str = "per_game",
) -> DataFrame:
    """Every per-team feature of each team game in one wide row.

    ``team_game`` carries the roll-up columns and ``team_absent_impact``. Added:
    Elo ratings, venue and travel, season day, trailing 15-game means, streak
    and rest days.

    The steps keyed by game (ratings join, snapshot city join, home-row city
    window) run on one partitioning by ``game_id``; the rest (rolling means,
    streak, rest days, travel, all partitioned by team or by team and season)
    run on one partitioning by ``team_id``. Lookups bounded by the number of
    teams or seasons are broadcast, so two shuffles of the wide rows suffice.
    """
    tf = add_game_venue(team_game.repartition("game_id"), games, aliases)
    tf = add_elo(tf, elo_mode, team_game)
    tf = tf.repartition("team_id")
    tf = add_season_day(tf, team_game)
    tf = add_team_rolling(tf)
    tf = add_win_streak(tf)
    tf = add_rest_days(tf)
    tf = add_travel_distance(tf, coords)
    return tf.withColumn("team_absent_impact", F.coalesce(F.col("team_absent_impact"), F.lit(0.0)))


def pair_sides(team_rows: DataFrame, shared: list[str] | None = None) -> DataFrame:
    """One row per game with exactly one home row and one away row, side by side.

    Every column other than ``game_id`` appears as ``home_<col>`` and
    ``away_<col>``; columns in ``shared`` appear once, from the home row.
    ``home_team_won`` is the home row's ``game_won``. Games missing a side or
    with two rows on one side give no row. One grouped pass picks both sides, so
    what leads to the rows is computed once.
    """
    shared = [c for c in (shared or []) if c in team_rows.columns]
    home_flag = F.coalesce(F.col("is_home_game"), F.lit(False))
    cols = [c for c in team_rows.columns if c != "game_id"]
    side = F.struct(*cols)
    games = team_rows.where("game_id IS NOT NULL").groupBy("game_id").agg(
        F.count_if(home_flag).alias("_n_home"),
        F.count_if(~home_flag).alias("_n_away"),
        F.any_value(F.when(home_flag, side), True).alias("_home"),
        F.any_value(F.when(~home_flag, side), True).alias("_away"),
    )
    paired = games.where("_n_home = 1 AND _n_away = 1").select(
        "game_id",
        *[F.col(f"_home.{c}").alias(c if c in shared else f"home_{c}") for c in cols],
        *[F.col(f"_away.{c}").alias(f"away_{c}") for c in cols if c not in shared],
    )
    if "home_game_won" in paired.columns:
        paired = paired.withColumn("home_team_won", F.col("home_game_won"))
    return paired


def matchup_features(team_features: DataFrame) -> DataFrame:
    """The training table: one row per game with both sides' features and the home-win label.

    The schema is fixed: shared columns come from the home row, and the streak
    is named ``<side>_team_win_streak`` as the model expects.
    """
    tf = team_features.withColumnRenamed("win_streak", "team_win_streak")
    return pair_sides(tf, SHARED_COLUMNS)


def model_rows(team_features: DataFrame) -> DataFrame:
    """The training table with only what models are fitted and judged on.

    A side holds every column it is given, so the statistics of the game itself are left out before pairing.
    """
    side = ["win_streak" if c == "team_win_streak" else c for c in SIDE_FEATURES]
    needed = ["game_id", "date", "season", "is_home_game", "game_won", *SHARED_FEATURES, *side]
    return matchup_features(team_features.select(*needed)).select("game_id", "date", "season", "home_team_won", *MODEL_FEATURES)


def collapse_equal_columns(paired: DataFrame) -> DataFrame:
    """Merge each ``home_X``/``away_X`` pair into ``X`` when the two agree on every row.

    One pass computes, per pair, whether every row agrees (a NULL on either side
    disagrees); the result is one boolean per column pair, read back to shape
    the projection. The output schema therefore depends on the data.
    """
    pairs = [c[len("home_"):] for c in paired.columns if c.startswith("home_") and f"away_{c[5:]}" in paired.columns]
    if not pairs:
        return paired
    checks = paired.agg(
        *[
            F.coalesce(F.bool_and(F.coalesce(F.col(f"home_{p}") == F.col(f"away_{p}"), F.lit(False))), F.lit(False)).alias(p)
            for p in pairs
        ]
    ).first()
    equal = {p for p in pairs if checks[p]}
    out = []
    for c in paired.columns:
        if c.startswith("home_") and c[5:] in equal:
            out.append(F.col(c).alias(c[5:]))
        elif c.startswith("away_") and c[5:] in equal:
            continue
        else:
            out.append(F.col(c))
    return paired.select(*out)
