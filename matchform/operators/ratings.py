"""Elo ratings: an ordered fold over games, season by season and in parallel per independent pool.

A game couples two teams' ratings, so the fold is neither a window nor separable by team. Teams that
never meet within a season, directly or through others, don't influence each other's ratings in it,
so the connected components of the season's "played against" graph are independent pools. They come
from min-label propagation over distinct team pairs, for all seasons at once. Each season then starts
from a table with one row per team, and a pandas function folds the narrow rows (ids, date and result)
of whole pools. Small pools share a call, since a call costs more than folding a few games.
"""

from __future__ import annotations

import sys
import time

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions.ratings import INITIAL_RATING, K_FACTOR
from matchform.session import broadcast_if_small, materialize
from matchform.sources.sinks import read_if_present

# The folds below run in Python workers; ship their code with the task so that
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RATING_COLUMNS = ["team_elo", "opponent_elo", "season_elo", "opponent_season_elo"]

_PRE_GAME_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATING_COLUMNS]
)

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("elo", T.DoubleType()),
        T.StructField("season_elo", T.DoubleType()),
        T.StructField("games_rated", T.LongType()),
    ]
)


def game_sides(team_game: DataFrame) -> DataFrame:
    """One row per game that has exactly two team rows: home and away ids and the home result.

    The home side is the row flagged ``is_home_game`` (or, failing that, the
    smaller team id); ``home_won`` is 1 only if that row has ``game_won`` = 1.
    ``played`` is false for scheduled games (no result yet): they read ratings
    but do not change them.
    """
    order = F.struct((~F.coalesce(F.col("is_home_game"), F.lit(False))).cast("int"), F.col("team_id"))
    return (
        team_game.groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("season").alias("season"),
            F.min("date").alias("date"),
            F.min_by("team_id", order).alias("home_id"),
            F.max_by("team_id", order).alias("away_id"),
            F.min_by("game_won", order).alias("_home_result"),
        )
        .where(F.col("_rows") == 2)
        .select(
            "game_id", "season", "date", "home_id", "away_id",
            F.when(F.col("_home_result") == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("home_won"),
            F.col("_home_result").isNotNull().alias("played"),
        )
    )


def season_pools(edges: DataFrame) -> DataFrame:
    """Connected components of each season's graph, given as (season, a, b) team pairs.

    Returns (season, team_id, pool), pool being the smallest team id of the component.
    Min-label propagation: each round every team takes the smallest label among
    itself and its neighbours; rounds stop when no label changes, which takes as
    many rounds as the widest component's diameter. Only distinct
    pairs travel, and each round's labels are checkpointed to bound lineage.
    """
    pairs = edges.select("season", F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna()
    both = materialize(pairs.union(pairs.select("season", F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.select("season", F.col("a").alias("team_id")).distinct().withColumn("pool", F.col("team_id")))
    while True:
        offered = both.join(labels.withColumnRenamed("team_id", "b"), ["season", "b"]).select(
            "season", F.col("a").alias("team_id"), "pool"
        )
        new = materialize(offered.union(labels).groupBy("season", "team_id").agg(F.min("pool").alias("pool")))
        changed = new.join(labels.withColumnRenamed("pool", "_old"), ["season", "team_id"]).where("pool <> _old")
        if changed.isEmpty():
            return new
        labels = new


#: Games of one season that pools may share a call with; only a single larger pool exceeds it by much.
GAMES_PER_CALL = 50_000


def _fold_pools(games: DataFrame, seed: DataFrame, fold, schema: T.StructType) -> DataFrame:
    """``fold(games, seed)`` over all pools: whole pools are dealt to as many calls as keep every core busy.

    Both frames have ``pool``. A team is in one pool only, so the folds of pools in one call don't mix.
    """
    calls = max(games.sparkSession.sparkContext.defaultParallelism, games.count() // GAMES_PER_CALL + 1)
    call = F.pmod(F.xxhash64("pool"), F.lit(calls))
    dealt = (df.withColumn("_call", call).repartition(calls, "_call").groupBy("_call") for df in (games, seed))
    return next(dealt).cogroup(next(dealt)).applyInPandas(fold, schema)


def _season_by_season(rows: DataFrame, team: str, opponent: str, fold) -> DataFrame:
    """Rows of ``fold(rows, seed)`` for every pool and season, one season after the other.

    ``seed`` has the rating (team_id, elo) with which each team of the pool enters the season. ``fold``
    gives pre-game ratings, and one row without a game for each team with the rating that it leaves with.
    """
    pools = season_pools(rows.select("season", F.col(team).alias("a"), F.col(opponent).alias("b")))
    known = broadcast_if_small(pools.withColumnRenamed("team_id", team))
    pooled = materialize(rows.join(known, ["season", team]))
    found: DataFrame | None = None
    for season in sorted(r.season for r in pools.select("season").distinct().collect()):
        here = pools.where(F.col("season") == season).select("team_id", "pool")
        if found is None:
            seed = here.where("false").withColumn("elo", F.lit(None).cast("double"))
        else:
            left = found.where("game_id IS NULL").groupBy("team_id").agg(F.max_by("team_elo", "season").alias("elo"))
            seed = here.join(left, "team_id")
        folded = _fold_pools(pooled.where(F.col("season") == season), seed, fold, _PRE_GAME_SCHEMA)
        part = materialize(folded.withColumn("season", F.lit(season)))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.sparkSession.createDataFrame([], _PRE_GAME_SCHEMA)
    return found.where("game_id IS NOT NULL").drop("season")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["game_id", "team_id"] + RATING_COLUMNS)
    return frame.astype({"game_id": "Int64"})


def _leaving(overall: dict[int, float]) -> list[tuple]:
    return [(None, team, elo, None, None, None) for team, elo in overall.items()]


def _expected(own: float, other: float) -> float:
    return 1.0 / (1.0 + 10.0 ** ((other - own) / 400.0))


def _fold_pre_game(k: float, initial: float):
    def fold(pdf: pd.DataFrame, seed: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "game_id"], kind="mergesort")
        overall = dict(zip(seed["team_id"], seed["elo"]))
        by_season: dict[int, float] = {}
        rows = []
        for g, h, a, won, played in zip(pdf["game_id"], pdf["home_id"], pdf["away_id"], pdf["home_won"], pdf["played"]):
            rh, ra = overall.get(h, initial), overall.get(a, initial)
            sh, sa = by_season.get(h, initial), by_season.get(a, initial)
            rows.append((g, h, rh, ra, sh, sa))
            rows.append((g, a, ra, rh, sa, sh))
            if not played:
                continue
            d = k * (won - _expected(rh, ra))
            overall[h], overall[a] = rh + d, ra - d
            ds = k * (won - _expected(sh, sa))
            by_season[h], by_season[a] = sh + ds, sa - ds
        return _frame(rows + _leaving(overall))

    return fold


def elo_pre_game(team_game: DataFrame, k: float = K_FACTOR, initial: float = INITIAL_RATING) -> DataFrame:
    """Ratings as each team stood before each game, one update per game.

    Games with two team rows are folded in (season, date, game_id) order; both
    rows get the pre-game all-time and season-pool ratings (the season pool
    restarts at ``initial``). Rows of games without an opponent row get NULLs.
    """
    keys = team_game.select("game_id", "team_id", "date", "season")
    return keys.join(pre_game_ratings(team_game, k, initial), ["game_id", "team_id"], "left")


def pre_game_ratings(team_game: DataFrame, k: float = K_FACTOR, initial: float = INITIAL_RATING) -> DataFrame:
    """(game_id, team_id, the four ratings) for the rows of rated games only, as the folds emit them."""
    return _season_by_season(materialize(game_sides(team_game)), "home_id", "away_id", _fold_pre_game(k, initial))


def _fold_per_row(k: float, initial: float):
    def fold(pdf: pd.DataFrame, seed: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "team_id"], kind="mergesort")
        overall = dict(zip(seed["team_id"], seed["elo"]))
        by_season: dict[int, float] = {}
        rows = []
        for g, t, o, won in zip(pdf["game_id"], pdf["team_id"], pdf["opponent_id"], pdf["score"]):
            ra, rb = overall.get(t, initial), overall.get(o, initial)
            sa, sb = by_season.get(t, initial), by_season.get(o, initial)
            rows.append((g, t, ra, rb, sa, sb))
            d = k * (won - _expected(ra, rb))
            overall[t], overall[o] = ra + d, rb - d
            ds = k * (won - _expected(sa, sb))
            by_season[t], by_season[o] = sa + ds, sb - ds
        return _frame(rows + _leaving(overall))

    return fold


def elo_replay_per_row(team_game: DataFrame, k: float = K_FACTOR, initial: float = INITIAL_RATING) -> DataFrame:
    """Ratings replayed row by row, each game applied once per team row.

    Rows are processed in (season, date, team_id) order. A row whose game has
    another team's row records both teams' current ratings, then applies its own
    result (1 if ``game_won`` = 1, else 0) to both. The second row of a game
    therefore sees the first row's update. Rows without an opponent stay NULL.
    """
    keys = team_game.select("game_id", "team_id", "date", "season")
    return keys.join(per_row_ratings(team_game, k, initial), ["game_id", "team_id"], "left")


def per_row_ratings(team_game: DataFrame, k: float = K_FACTOR, initial: float = INITIAL_RATING) -> DataFrame:
    """(game_id, team_id, the four ratings) of the row-by-row replay, for rows with an opponent only."""
    rows = team_game.select("game_id", "team_id", "season", "date", "game_won")
    other = rows.select(F.col("game_id"), F.col("team_id").alias("opponent_id"))
    opp = (
        rows.join(other, "game_id")
        .where(F.col("team_id") != F.col("opponent_id"))
        .groupBy("game_id", "team_id", "season", "date", "game_won")
        .agg(F.min("opponent_id").alias("opponent_id"))
        .withColumn("score", F.when(F.col("game_won") == 1, F.lit(1.0)).otherwise(F.lit(0.0)))
    )
    return _season_by_season(materialize(opp), "team_id", "opponent_id", _fold_per_row(k, initial))


def _fold_state(k: float, initial: float):
    """Fold one season of whole pools onto their teams' ratings."""

    def fold(games: pd.DataFrame, seed: pd.DataFrame) -> pd.DataFrame:
        state = {t: [s, e, se, n] for t, s, e, se, n in zip(*(seed[f.name] for f in _STATE_SCHEMA.fields))}
        games = games.sort_values(["date", "game_id"], kind="mergesort")
        for s, h, a, won in zip(games["season"], games["home_id"], games["away_id"], games["home_won"]):
            home, away = (state.setdefault(t, [s, initial, initial, 0]) for t in (h, a))
            for team in (home, away):
                if team[0] != s:
                    team[0], team[2] = s, initial
            for at in (1, 2):
                d = k * (won - _expected(home[at], away[at]))
                home[at], away[at] = home[at] + d, away[at] - d
            home[3], away[3] = home[3] + 1, away[3] + 1
        return pd.DataFrame([(t, *values) for t, values in state.items()], columns=[f.name for f in _STATE_SCHEMA.fields])

    return fold


def fold_ratings_forward(
    state: DataFrame | None, games: DataFrame, k: float = K_FACTOR, initial: float = INITIAL_RATING
) -> DataFrame:
    """New rating state after folding ``games`` (from :func:`game_sides`) onto ``state``, season by season.

    ``state`` holds (team_id, season, elo, season_elo, games_rated) per team, or
    None to start every team at ``initial``. Teams absent from ``games`` keep
    their rows unchanged.
    """
    columns = [f.name for f in _STATE_SCHEMA.fields]
    state = games.sparkSession.createDataFrame([], _STATE_SCHEMA) if state is None else state.select(*columns)
    every = season_pools(games.select("season", F.col("home_id").alias("a"), F.col("away_id").alias("b")))
    for season in sorted(r.season for r in every.select("season").distinct().collect()):
        pools = every.where(F.col("season") == season).select("team_id", "pool")
        pooled = games.where(F.col("season") == season).join(broadcast_if_small(pools.toDF("home_id", "pool")), "home_id")
        folded = _fold_pools(pooled, state.join(pools, "team_id"), _fold_state(k, initial), _STATE_SCHEMA)
        untouched = state.join(pools, "team_id", "left_anti").select(*columns)
        state = materialize(untouched.unionByName(folded))
    return state


class RatingStore:
    """Ratings saved per run, so that daily runs fold only new games.

    ``states`` has each run's complete state, ``games`` the games that it folded. A run starts from the
    newest state that no new game precedes. Games that arrive late, for dates already folded, therefore
    take the ratings back to before the earliest of them, and what follows is folded again. A run
    counts once its entry stands in ``runs``, which is written last: after a stop, and when nothing is
    new, the next run leaves the same ratings as one full replay.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _valid(self) -> list:
        """Runs (run, since, until) that still hold, oldest first: none after them started from an earlier state."""
        runs = read_if_present(self.spark, f"{self.path}/runs")
        kept: list = []
        for run in sorted(runs.collect(), key=lambda r: r.run) if runs is not None else []:  # one row per run
            while kept and (run.since is None or kept[-1].until > run.since):
                kept.pop()
            kept.append(run)
        return kept

    def _of(self, table: str, runs: list) -> DataFrame | None:
        if not runs:
            return None
        return self.spark.read.parquet(f"{self.path}/{table}").where(F.col("run").isin([r.run for r in runs])).drop("run")

    def latest(self) -> DataFrame | None:
        """The current state, None before the first run."""
        return self._of("states", self._valid()[-1:])

    def update(self, team_game: DataFrame, through=None) -> DataFrame:
        """Fold the games that no run has folded yet (dated up to ``through`` if given) and save the state."""
        games = game_sides(team_game).where("played")
        if through is not None:
            games = games.where(F.col("date") <= F.lit(through))
        games = materialize(games)
        runs = self._valid()
        folded = self._of("games", runs)
        new = games if folded is None else games.join(folded, "game_id", "left_anti")
        first, last = new.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return self.latest() if runs else self.spark.createDataFrame([], _STATE_SCHEMA)
        kept = [r for r in runs if r.until < first]
        since = kept[-1].until if kept else None
        again = games if since is None else games.where(F.col("date") > F.lit(since))
        until = max(last, runs[-1].until) if runs else last
        number = time.time_ns()
        state = fold_ratings_forward(self._of("states", kept[-1:]), again)
        for table, rows in (("states", state), ("games", again.select("game_id"))):
            rows.withColumn("run", F.lit(number)).write.mode("append").partitionBy("run").parquet(f"{self.path}/{table}")
        entry = self.spark.createDataFrame([(number, since, until)], "run long, since date, until date")
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        return self.latest()
