"""matchform: head-to-head match analytics on Spark.

Ingests basketball box scores and advanced statistics, rolls player lines up to
team games, derives time-series features (trailing form, streaks, rest days,
travel, absence impact, Elo ratings), trains and applies a gradient-boosted
home-win model and produces prediction, injury, model-quality and odds reports.

Every operator is a ``DataFrame -> DataFrame`` function; ``matchform.plans``
composes them into jobs that read a folder of Parquet tables.
"""

__all__ = ["session"]
