"""Player-game rows: box scores joined to advanced stats, absences, form and importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.text import nan_doubles_to_null, nan_to_null
from matchform.operators.boxscores import distinct_lines, first_of_copies, flag_absences, with_minutes

# The fifteen per-player advanced metrics, as stored.
ADVANCED_METRICS = [
    "pie", "pace", "assist_percentage", "assist_ratio", "assist_to_turnover", "defensive_rating",
    "defensive_rebound_percentage", "effective_field_goal_percentage", "net_rating",
    "offensive_rating", "offensive_rebound_percentage", "rebound_percentage",
    "true_shooting_percentage", "turnover_ratio", "usage_percentage",
]
SHOOTING_PERCENTAGES = ["fg_pct", "fg3_pct", "ft_pct"]
# Trailing form inputs and the weights that turn them into a player's importance.
FORM_COLUMNS = ["minutes", "pie", "usage_percentage", "net_rating", "pts"]
IMPORTANCE_WEIGHTS = {
    "minutes": 0.4, "pie": 0.2, "usage_percentage": 0.15, "net_rating": 0.15, "pts": 0.1,
}
ROLLING_GAMES = 15

_ADVANCED_KEEP = ["game_id", "team_id", "game_postseason"] + ADVANCED_METRICS


def distinct_advanced(adv: DataFrame) -> DataFrame:
    """One row per advanced-stat id (a repeated id is a repeated delivery); NaN metrics as NULL.

    Copies share their player, date and teams, so keying on those too removes the same rows, on a
    partitioning by player and in the order that the join to box scores needs.
    """
    keys = ["player_id", "game_date", "game_home_team_id", "game_visitor_team_id", "id"]
    return nan_doubles_to_null(first_of_copies(adv, keys), ADVANCED_METRICS)


def join_advanced(lines: DataFrame, adv: DataFrame) -> DataFrame:
    """Left-join each box-score line to its advanced-stat row by player, date and both teams."""
    right = adv.select(
        F.col("player_id").alias("_a_player_id"),
        F.col("game_date").alias("_a_date"),
        F.col("game_home_team_id").alias("_a_home"),
        F.col("game_visitor_team_id").alias("_a_visitor"),
        *_ADVANCED_KEEP,
    )
    cond = [
        lines["player_id"] == right["_a_player_id"],
        lines["date"] == right["_a_date"],
        lines["home_team_id"] == right["_a_home"],
        lines["visitor_team_id"] == right["_a_visitor"],
    ]
    joined = lines.join(right, cond, "left")
    return joined.drop("_a_player_id", "_a_date", "_a_home", "_a_visitor")


def trailing_mean_columns(
    df: DataFrame, entity: str, columns: list[str], n: int = ROLLING_GAMES, order: tuple[str, ...] = ("date", "game_id")
) -> DataFrame:
    """Add ``<col>_rolling<n>``: the mean of the non-NULL values among the up-to-n earlier rows.

    A NULL still takes one of the n slots; the first row, or a window of NULLs,
    gives NULL. All columns share one window, so they cost a single sort.
    """
    w = Window.partitionBy(entity).orderBy(*order).rowsBetween(-n, -1)
    return df.withColumns({f"{c}_rolling{n}": F.avg(F.col(c)).over(w) for c in columns})


def importance(df: DataFrame, n: int = ROLLING_GAMES, weights: dict[str, float] | None = None) -> F.Column:
    """Weighted sum of a player's trailing form; NULL if any term is NULL."""
    weights = weights or IMPORTANCE_WEIGHTS
    total = None
    for col, w in weights.items():
        term = F.lit(w) * F.col(f"{col}_rolling{n}")
        total = term if total is None else total + term
    return total


def played_or_missed(box: DataFrame, adv: DataFrame, absence_threshold: float = 5.0) -> DataFrame:
    """Player-game lines with advanced metrics as joined and the absence flag, without idle rows."""
    lines = with_minutes(distinct_lines(box.repartition("player_id")))
    joined = join_advanced(lines, distinct_advanced(adv.repartition("player_id")))
    joined = joined.withColumns({c: F.coalesce(nan_to_null(F.col(c)), F.lit(0.0)) for c in SHOOTING_PERCENTAGES})
    joined = joined.withColumn(
        "joined_ids", F.col("game_id").isNotNull() & F.col("team_id").isNotNull()
    )
    flagged = flag_absences(joined, absence_threshold)
    return flagged.where(F.col("is_absent") | (F.col("minutes") != 0))


def current_form(lines: DataFrame, roster: DataFrame, injuries: DataFrame, n: int = ROLLING_GAMES) -> DataFrame:
    """Every roster player's form over the latest ``n`` of ``lines``, the importance it gives, and an injury mark."""
    newest = Window.partitionBy("player_id").orderBy(F.col("date").desc(), F.col("game_id").desc())
    form = lines.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= n).groupBy("player_id").agg(
        F.count("*").alias("games"),
        F.max("date").alias("last_game"),
        *[F.avg(nan_to_null(F.col(c).cast("double"))).alias(f"{c}_rolling{n}") for c in FORM_COLUMNS],
    )
    hurt = injuries.select("player_id").distinct().withColumn("_hurt", F.lit(True))
    named = roster.select(F.col("id").alias("player_id"), "first_name", "last_name", "team_id", "team_full_name")
    joined = named.join(form, "player_id", "left").join(hurt, "player_id", "left")
    return joined.select(
        *named.columns,
        F.coalesce("_hurt", F.lit(False)).alias("injured"),
        F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        "last_game",
        *[f"{c}_rolling{n}" for c in FORM_COLUMNS],
        importance(joined, n).alias("player_importance"),
    )


def build_player_game(box: DataFrame, adv: DataFrame, absence_threshold: float = 5.0) -> DataFrame:
    """Cleaned player-game rows with every column the team roll-up and features need.

    Steps, in order: one row per line with numeric minutes; left join to the
    advanced stats; shooting percentages NULL -> 0; absence flag from the
    season's mean minutes; idle rows dropped (zero minutes, not absent);
    trailing form and importance from the metrics as joined; game id recovered
    from the other rows of the same game; team id inferred from the side's name;
    metrics NULL -> 0 on zero-minute rows.

    ``joined_ids`` records whether the advanced row supplied both ids, which the
    absence impact needs.

    Both inputs are hashed by ``player_id`` once; the de-duplication, the join
    (whose keys include the player) and every per-player window then run on
    that partitioning without another shuffle. The game id recovery shuffles
    by game (date and both teams), which the team roll-up reuses.
    """
    # found before the shuffles, so that the name of the player's team need not travel
    own = F.when(F.col("team") == F.col("home_team"), F.col("home_team_id")).when(
        F.col("team") == F.col("visitor_team"), F.col("visitor_team_id")
    )
    kept = played_or_missed(box.withColumn("_own_id", own), adv, absence_threshold)
    formed = trailing_mean_columns(kept, "player_id", FORM_COLUMNS, order=("date", "game_id"))
    formed = formed.withColumn("player_importance", importance(formed))
    game = Window.partitionBy("date", "home_team_id", "visitor_team_id")
    recovered = formed.withColumn(
        "game_id", F.coalesce(F.col("game_id"), F.max("game_id").over(game))
    ).withColumn("team_id", F.coalesce("team_id", "_own_id")).drop("_own_id")
    idle = F.col("minutes") == 0
    return recovered.withColumns(
        {m: F.when(idle, F.coalesce(F.col(m), F.lit(0.0))).otherwise(F.col(m)) for m in ADVANCED_METRICS}
    )


PLAYER_GAME_COLUMNS = [
    "date", "season", "game_id", "team_id", "player_id", "home_team_id", "visitor_team_id",
    "minutes", "is_absent", "pts", "fg_pct", "pie", "pace", "usage_percentage", "net_rating",
]


def rolling_form(player_game: DataFrame) -> DataFrame:
    """Each player's trailing 15-game form going into each game."""
    return player_game.select(
        "date", "player_id", "game_id", *[f"{c}_rolling{ROLLING_GAMES}" for c in FORM_COLUMNS]
    )


def absence_impact(player_game: DataFrame) -> DataFrame:
    """Per (game, team): absent regular players and the importance they carried.

    Importance counts only for absentees whose advanced row supplied both ids;
    others add to the count but not to the impact.
    """
    keyed = player_game.where(F.col("game_id").isNotNull() & F.col("team_id").isNotNull())
    counted = F.col("is_absent") & F.col("joined_ids")
    return keyed.groupBy("game_id", "team_id").agg(
        F.count_if(F.col("is_absent")).alias("absent_players"),
        F.coalesce(
            F.sum(F.when(counted, F.col("player_importance"))), F.lit(0.0)
        ).alias("team_absent_impact"),
    )


def results_without_player(player_game: DataFrame) -> DataFrame:
    """Per season, team and player with an absence: the team's results with the player and without.

    A tie is a win for neither side; games without both scores don't count. The scores of a game are
    taken over all of its lines, on the partitioning by game that the rows already have.
    """
    game = Window.partitionBy("date", "home_team_id", "visitor_team_id")
    keyed = player_game.where("game_id IS NOT NULL AND team_id IS NOT NULL")
    ahead = F.min("home_score").over(game) - F.min("visitor_score").over(game)
    lines = keyed.select(
        "season", "team_id", "player_id", F.coalesce("is_absent", F.lit(False)).alias("_absent"),
        F.when(F.col("team_id") == F.col("home_team_id"), ahead).otherwise(-ahead).alias("_margin"),
    ).where("_margin IS NOT NULL")

    def results(suffix: str, counted):
        return [
            F.count_if(counted).alias(f"games_{suffix}"),
            F.count_if(counted & (F.col("_margin") > 0)).alias(f"wins_{suffix}"),
            F.avg(F.when(counted, F.col("_margin"))).alias(f"margin_{suffix}"),
        ]

    grouped = lines.groupBy("season", "team_id", "player_id").agg(
        *results("with", ~F.col("_absent")), *results("without", F.col("_absent"))
    )
    return grouped.where("games_without > 0")
