"""Elo rating arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K_FACTOR = 20.0
INITIAL_RATING = 1500.0


def elo_expected(own: Column, other: Column) -> Column:
    """Expected score of a side rated ``own`` against one rated ``other``."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (other - own) / F.lit(400.0)))
