"""Incremental-load bookkeeping: high-water mark, load window, arrival checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.clock import clock_to_minutes
from matchform.functions.dates import date_range, local_date
from matchform.session import broadcast_if_small


def _as_date(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def high_water_mark(box_scores: DataFrame, advanced_stats: DataFrame) -> DataFrame:
    """One row: newest date of each fact table and the next date to load.

    ``next_date`` is the later newest date plus one day (a lagging table is not
    caught up); an empty table is ignored and two empty tables give NULL,
    meaning "load everything". Each maximum is a partial aggregate.
    """
    box = box_scores.agg(F.max("date").alias("box_scores_max"))
    adv = advanced_stats.agg(F.max("game_date").alias("advanced_stats_max"))
    both = box.crossJoin(adv)
    return both.select(
        F.date_add(F.greatest("box_scores_max", "advanced_stats_max"), 1).alias("next_date"),
        "box_scores_max",
        "advanced_stats_max",
    )


def load_window(box_scores: DataFrame, advanced_stats: DataFrame, as_of) -> DataFrame:
    """One row (start, end): the dates the next load must fetch, end being the day before ``as_of``.

    ``start`` is the high-water mark's next date, or the earliest stored game
    date when the mark is NULL (NULL too when both tables are empty).
    """
    hwm = high_water_mark(box_scores, advanced_stats)
    first = box_scores.agg(F.min("date").alias("_b")).crossJoin(advanced_stats.agg(F.min("game_date").alias("_a")))
    return hwm.crossJoin(first).select(
        F.coalesce(F.col("next_date"), F.least("_b", "_a")).alias("start"),
        F.date_sub(_as_date(as_of), 1).alias("end"),
        "next_date",
    )


def date_spine(window: DataFrame) -> DataFrame:
    """One row per date from ``start`` through ``end`` (none if start is after end or NULL)."""
    return window.select(F.explode(date_range(F.col("start"), F.col("end"))).alias("load_date"))


def within_load_window(rows: DataFrame, date_col: str, hwm: DataFrame, as_of) -> DataFrame:
    """Rows dated from the high-water mark's next date (no lower bound if NULL) through as_of - 1.

    The one-row mark is broadcast to every task.
    """
    mark = F.broadcast(hwm.select(F.col("next_date").alias("_next")))
    last = F.date_sub(_as_date(as_of), 1)
    kept = rows.crossJoin(mark).where(
        (F.col("_next").isNull() | (F.col(date_col) >= F.col("_next"))) & (F.col(date_col) <= last)
    )
    return kept.drop("_next")


def box_score_increment(flat_docs: DataFrame, hwm: DataFrame, as_of) -> DataFrame:
    """Flattened box-score lines inside the load window, with numeric minutes."""
    rows = within_load_window(flat_docs, "date", hwm, as_of)
    return rows.withColumn("minutes", clock_to_minutes(F.col("minutes")))


def last_delivered(rows: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """One row per key: the latest by ``order``, and of several the largest in all its columns."""
    others = [c for c in rows.columns if c not in (order, *keys)]
    best = rows.groupBy(*keys).agg(F.max(F.struct(order, *others)).alias("_row"))
    return best.select(*keys, "_row.*").select(*rows.columns)


def not_stored(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Those of the new ``rows`` whose key no stored row has.

    New rows are few beside the stored ones. Their keys, if they pass a size check, are sent to every
    task, so the stored table is read once and not shuffled.
    """
    wanted = broadcast_if_small(rows.select(*keys).distinct())
    known = stored.select(*keys).join(wanted, keys, "left_semi").distinct()
    return rows.join(known, keys, "left_anti").select(*rows.columns)


def late_arrivals(box_scores: DataFrame) -> DataFrame:
    """Per game date with late rows: late rows, all rows and the largest delay in days.

    A row is late when it arrived on a UTC day more than one day after its game date.
    """
    delay = F.datediff(local_date(F.col("fetched_at"), "UTC"), F.col("date"))
    per_date = box_scores.groupBy("date").agg(
        F.count_if(delay > 1).alias("late_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return per_date.where(F.col("late_rows") > 0)


def fact_table_sync(box_scores: DataFrame, advanced_stats: DataFrame) -> DataFrame:
    """Per date present in either fact table: games and distinct player rows on each side."""
    box = box_scores.groupBy("date").agg(
        F.count_distinct("home_team_id", "visitor_team_id").alias("box_games"),
        F.count_distinct("player_id").alias("box_rows"),
    )
    adv = advanced_stats.groupBy(F.col("game_date").alias("date")).agg(
        F.count_distinct("game_id").alias("advanced_games"),
        F.count_distinct("id").alias("advanced_rows"),
    )
    joined = box.join(adv, "date", "full")
    return joined.select(
        "date",
        F.coalesce("box_games", F.lit(0)).alias("box_games"),
        F.coalesce("advanced_games", F.lit(0)).alias("advanced_games"),
        F.coalesce("box_rows", F.lit(0)).alias("box_rows"),
        F.coalesce("advanced_rows", F.lit(0)).alias("advanced_rows"),
    )


def newest_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The newest ``n`` rows by ``order`` (a top-k: ordered take, no full sort)."""
    return df.orderBy(F.col(order).desc()).limit(n)


def arrival_local_days(box_scores: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Each distinct arrival instant with its calendar day in ``zone``."""
    instants = box_scores.select("fetched_at").distinct()
    return instants.select("fetched_at", local_date(F.col("fetched_at"), zone).alias("local_date"))
