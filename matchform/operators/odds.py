"""Sportsbook prices: current quotes, implied and margin-free probabilities, expected value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.odds import american_to_decimal, expected_profit, implied_probability
from matchform.functions.text import normalized_label

SIDES = ("home", "away")


def latest_quotes(odds: DataFrame) -> DataFrame:
    """The current price per (game, book, side): the latest quote, ties to the larger quote id.

    Sides are trimmed and lower-cased; other sides are dropped. Repeated quotes
    (same quote id) count once. ``quotes`` counts distinct quote ids. The pick is
    a partial aggregate (``max_by``), so a heavily quoted market never lands
    whole on one task.
    """
    clean = odds.withColumn("side", normalized_label(F.col("side"))).where(F.col("side").isin(*SIDES))
    order = F.struct("quoted_at", "quote_id")
    latest = clean.groupBy("game_id", "book", "side").agg(
        F.max_by(F.struct("american_odds", "quoted_at"), order).alias("_last"),
        F.count_distinct("quote_id").alias("quotes"),
    )
    return latest.select(
        "game_id", "book", "side",
        F.col("_last.american_odds").alias("american_odds"),
        F.col("_last.quoted_at").alias("quoted_at"),
        "quotes",
    )


def decimal_odds(quotes: DataFrame) -> DataFrame:
    """Decimal odds and implied probability of each quote (NULL for a NULL or zero price)."""
    dec = american_to_decimal(F.col("american_odds"))
    return quotes.select(
        "game_id", "book", "side", "american_odds",
        dec.alias("decimal_odds"), implied_probability(dec).alias("implied_probability"),
    )


def no_vig_probabilities(decimal: DataFrame) -> DataFrame:
    """Each book's two implied probabilities for a game scaled to sum to one, with the margin.

    Only (game, book) markets with both a home and an away probability count.
    """
    priced = decimal.where(F.col("implied_probability").isNotNull())
    market = Window.partitionBy("game_id", "book")
    with_totals = priced.withColumns(
        {
            "_sides": F.size(F.collect_set("side").over(market)),
            "_total": F.sum("implied_probability").over(market),
        }
    )
    both = with_totals.where(F.col("_sides") == 2)
    return both.select(
        "game_id", "book", "side",
        (F.col("implied_probability") / F.col("_total")).alias("fair_probability"),
        (F.col("_total") - F.lit(1.0)).alias("margin"),
    )


def market_home_probability(no_vig: DataFrame) -> DataFrame:
    """Consensus fair home-win probability per game across the books quoting it."""
    home = no_vig.where(F.col("side") == "home")
    return home.groupBy("game_id").agg(
        F.count_distinct("book").alias("books"),
        F.avg("fair_probability").alias("mean_fair_home"),
        F.min("fair_probability").alias("min_fair_home"),
        F.max("fair_probability").alias("max_fair_home"),
    )


def expected_value(decimal: DataFrame, win_probability: DataFrame) -> DataFrame:
    """Expected profit per unit staked on each side at each book, from the home-win probability."""
    priced = decimal.where(F.col("decimal_odds").isNotNull())
    joined = priced.join(win_probability, "game_id")
    p = F.when(F.col("side") == "home", F.col("home_win_probability")).otherwise(
        F.lit(1.0) - F.col("home_win_probability")
    )
    return joined.select(
        "game_id", "book", "side", "decimal_odds", p.alias("probability"),
        expected_profit(p, F.col("decimal_odds")).alias("expected_value"),
    )


def best_value_bets(ev: DataFrame) -> DataFrame:
    """Positive-expected-value bets per game, ranked (ties share a rank), the top flagged."""
    positive = ev.where(F.col("expected_value") > 0)
    game = Window.partitionBy("game_id").orderBy(F.col("expected_value").desc())
    ranked = positive.withColumn("rank_in_game", F.rank().over(game).cast("int"))
    return ranked.select(
        "game_id", "book", "side", "expected_value", "rank_in_game",
        (F.col("rank_in_game") == 1).alias("best"),
    )


def model_against_market(schedule: DataFrame, predictions: DataFrame, market: DataFrame, even: float = 1e-6) -> DataFrame:
    """Each scheduled game's stored pick beside the bookmakers' favourite, and whether they agree.

    A game without a stored pick of one of its teams has no ``model_pick``, one priced within ``even``
    of 0.5 no ``market_pick``. ``market`` is the result of :func:`market_home_probability`.
    """
    picks = predictions.select("game_id", "predicted_winner")
    prices = market.select("game_id", "books", F.col("mean_fair_home").alias("market_home"))
    joined = schedule.join(picks, "game_id", "left").join(prices, "game_id", "left")
    winner, lead = F.col("predicted_winner"), F.col("market_home") - 0.5
    out = joined.select(
        "game_id", "date", "home_team", "away_team",
        F.when(winner == F.col("home_team"), "home").when(winner == F.col("away_team"), "away").alias("model_pick"),
        F.coalesce("books", F.lit(0)).cast("long").alias("books"),
        "market_home",
        F.when(lead > even, "home").when(lead < -even, "away").alias("market_pick"),
    )
    return out.withColumn("agree", F.col("model_pick") == F.col("market_pick"))


def priced_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes of either side that have a price, sides normalised."""
    named = quotes.withColumn("side", normalized_label(F.col("side")))
    return named.where(F.col("side").isin(*SIDES) & (F.col("american_odds") != 0))


def quote_extremes(quotes: DataFrame) -> DataFrame:
    """Count, first, best and last price per game, book and side, of quotes that each occur once.

    The result can be merged with that of other quotes; see :func:`merge_extremes`.
    """
    price = F.struct("quoted_at", "quote_id", "american_odds")
    return quotes.groupBy("game_id", "book", "side").agg(
        F.count("*").alias("quotes"),
        F.min(price).alias("opening"),
        F.max(F.struct(american_to_decimal(F.col("american_odds")).alias("decimal_odds"), "american_odds")).alias("best"),
        F.max(price).alias("current"),
    )


def merge_extremes(first: DataFrame, second: DataFrame) -> DataFrame:
    """The extremes of two sets of quotes that share none."""
    return first.unionByName(second).groupBy("game_id", "book", "side").agg(
        F.sum("quotes").alias("quotes"), F.min("opening").alias("opening"), F.max("best").alias("best"), F.max("current").alias("current")
    )


def odds_movement(extremes: DataFrame) -> DataFrame:
    """Opening, best and current price, and how much likelier the side has become by its price."""
    opening, current = F.col("opening.american_odds"), F.col("current.american_odds")
    return extremes.select(
        "game_id", "book", "side", "quotes",
        opening.alias("opening_odds"), F.col("best.american_odds").alias("best_odds"), current.alias("current_odds"),
        (implied_probability(american_to_decimal(current)) - implied_probability(american_to_decimal(opening))).alias("move"),
    )
