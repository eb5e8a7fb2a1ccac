"""Access to the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from matchform.operators.players import ADVANCED_METRICS

# The tables of the data set, by name.
FACT_TABLES = ("box_scores", "advanced_stats")
HISTORY_TABLES = ("past_games", "predictions")
SNAPSHOT_TABLES = ("games", "active_players", "player_injuries")
LANDED_TABLES = ("box_score_docs", "advanced_stat_pages")
MARKET_TABLES = ("betting_odds",)
DIMENSION_TABLES = ("city_coords", "city_aliases")
ALL_TABLES = FACT_TABLES + SNAPSHOT_TABLES + LANDED_TABLES + MARKET_TABLES + DIMENSION_TABLES

GAMES_DDL = (
    "id BIGINT, date DATE, season INT, status STRING, period INT, postseason BOOLEAN, home_team_id BIGINT, "
    "home_team_full_name STRING, home_team_city STRING, visitor_team_id BIGINT, visitor_team_full_name STRING, "
    "home_team_score INT, visitor_team_score INT"
)
ADVANCED_STATS_DDL = (
    "id BIGINT, player_id BIGINT, player_first_name STRING, player_last_name STRING, player_team_id BIGINT, "
    "team_id BIGINT, game_id BIGINT, game_date DATE, game_season INT, game_status STRING, game_period INT, "
    "game_postseason STRING, game_home_team_id BIGINT, game_visitor_team_id BIGINT, game_home_team_score INT, "
    "game_visitor_team_score INT, "
    + ", ".join(f"{metric} DOUBLE" for metric in ADVANCED_METRICS)
    + ", fetched_at TIMESTAMP"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; columns are pruned and filters pushed down by the optimizer."""
    return spark.read.parquet(table_path(root, name))


class DataSet:
    """A folder of stored tables, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES + HISTORY_TABLES:
            return self.table(name)
        raise AttributeError(name)


def bound_query(spark: SparkSession, root: str, text: str, values: dict) -> DataFrame:
    """Rows of a SELECT over the tables in ``root``, which it calls by their names.

    Each ``:name`` in the text takes its value from ``values``. Values are bound as literals and never
    become part of the text; a name without a value is an error, and so is any other kind of statement.
    Filters reach the scans as in any other query. The views live in a session of their own.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in ALL_TABLES + HISTORY_TABLES:
        if re.search(rf"\b{name}\b", text, re.IGNORECASE):
            read_table(own, root, name).createOrReplaceTempView(name)
    # as a subquery, the text can only be a query
    return own.sql(f"SELECT * FROM (\n{text.strip().rstrip(';')}\n)", args=values)
