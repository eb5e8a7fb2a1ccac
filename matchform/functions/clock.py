"""Game-clock text to a number of minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "M:S" with two integer parts, whitespace allowed around each part.
_CLOCK = r"^\s*([+-]?\d+)\s*:\s*([+-]?\d+)\s*$"
# A plain decimal number such as "12", "7.5" or "1e2", nothing else.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def clock_to_minutes(text: Column | str) -> Column:
    """Minutes played from box-score clock text.

    "M:S" gives M + S/60, a plain number gives itself, and NULL, blank, "DNP"
    or any other text (three parts, stray characters) gives 0.0. Never NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    mins = F.regexp_extract(c, _CLOCK, 1).cast("double")
    secs = F.regexp_extract(c, _CLOCK, 2).cast("double")
    return (
        F.when(c.rlike(_CLOCK), mins + secs / F.lit(60.0))
        .when(c.rlike(_NUMBER), F.trim(c).cast("double"))
        .otherwise(F.lit(0.0))
    )
