"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_date(instant: Column, zone: str = "America/New_York") -> Column:
    """Calendar date of an instant in ``zone``, daylight saving included, whatever the session's time zone."""
    seconds = (F.unix_micros(instant) / 1_000_000).cast("decimal(18,6)")
    none = F.lit(0)
    wall_clock = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(none, none, none, seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), wall_clock).cast("date")


def date_range(start: Column, end: Column) -> Column:
    """Array of every date from start to end inclusive; empty when start > end or either is NULL."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
