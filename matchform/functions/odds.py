"""Betting price arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def american_to_decimal(american: Column) -> Column:
    """Decimal odds of an American price: 1 + a/100 above zero, 1 + 100/|a| below; NULL for 0 or NULL."""
    a = american.cast("double")
    return F.when(a > 0, F.lit(1.0) + a / F.lit(100.0)).when(a < 0, F.lit(1.0) + F.lit(100.0) / F.abs(a))


def implied_probability(decimal_odds: Column) -> Column:
    """Break-even win probability of a decimal price."""
    return F.when(decimal_odds != 0, F.lit(1.0) / decimal_odds)


def expected_profit(probability: Column, decimal_odds: Column) -> Column:
    """Expected profit per unit staked: p * (decimal - 1) - (1 - p)."""
    return probability * (decimal_odds - F.lit(1.0)) - (F.lit(1.0) - probability)
