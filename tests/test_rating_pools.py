"""Rating folds of many small pools."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.operators import ratings


def test_small_pools_share_calls(spark):
    # made-up games of 400 pairs of teams that meet nobody else
    games = spark.range(400).select(F.col("id").alias("game_id"), F.col("id").alias("pool"))

    def count(rows: pd.DataFrame, seed: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"games": [len(rows)]})

    calls = ratings._fold_pools(games, games.select("pool").where("false"), count, T.StructType.fromDDL("games long")).collect()
    assert sum(r.games for r in calls) == 400
    assert len(calls) <= spark.sparkContext.defaultParallelism
