"""Cleaning of text, flags and floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANK = r"(?U)^\s*$"


def blank_to_null(c: Column) -> Column:
    """Empty or all-whitespace text (Unicode spaces included) becomes NULL; other text is kept as is."""
    return F.when(~c.rlike(_BLANK), c)


def blank_strings_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`blank_to_null` to every top-level string column (or to ``columns``)."""
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: blank_to_null(F.col(n)) for n in names}) if names else df


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it instead of propagating it."""
    return F.when(~F.isnan(c), c)


def nan_doubles_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`nan_to_null` to every double column (or to ``columns``)."""
    names = columns or [
        f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    return df.withColumns({n: nan_to_null(F.col(n)) for n in names}) if names else df


def flag_is_true(c: Column) -> Column:
    """1 when the text reads 'true' or '1' in any case and padding, else 0 (NULL included)."""
    return F.when(F.lower(F.trim(c.cast("string"))).isin("true", "1"), F.lit(1)).otherwise(F.lit(0))


def normalized_label(c: Column) -> Column:
    """Lower-cased text without white space around it, for labels such as a betting side or an injury status."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
