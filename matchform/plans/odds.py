"""Odds jobs: current prices, implied and margin-free probabilities, expected value of bets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import odds
from matchform.operators import schedule as sched
from matchform.plans import model as model_plans
from matchform.sources.tables import DataSet

DEFAULT_AS_OF = "2024-01-15"


def _decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.decimal_odds(odds.latest_quotes(DataSet(spark, data_dir).betting_odds))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent quote per game, book and side, sides normalised."""
    return odds.latest_quotes(DataSet(spark, data_dir).betting_odds)


def decimal_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal odds and implied probability of each current quote."""
    return _decimal(spark, data_dir)


def no_vig_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's two-sided market with the bookmaker margin removed."""
    return odds.no_vig_probabilities(_decimal(spark, data_dir))


def market_home_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus fair home-win probability per game across books."""
    return odds.market_home_probability(odds.no_vig_probabilities(_decimal(spark, data_dir)))


def model_against_market(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored pick of each coming game beside the bookmakers' favourite."""
    ds = DataSet(spark, data_dir)
    return odds.model_against_market(sched.upcoming_schedule(ds.games, as_of), ds.predictions, market_home_probability(spark, data_dir))


def expected_value(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """Expected profit per unit staked on each side at each book, from the model's probability."""
    p = model_plans.win_probability(spark, data_dir, as_of, model_path)
    return odds.expected_value(_decimal(spark, data_dir), p)


def best_value_bets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_path: str | None = None) -> DataFrame:
    """Positive-expected-value bets per game, the best side and book flagged."""
    return odds.best_value_bets(expected_value(spark, data_dir, as_of, model_path))
