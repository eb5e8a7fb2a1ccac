"""Streaming odds: as quotes arrive, keep the opening, best and current price of every game side at each book.

The stream drops repeated quotes (its state holds the ids seen) and merges the extremes of each
micro-batch into a versioned table. Every row names the micro-batch that was merged last, so one that is
replayed after a stop is recognised and not counted twice. Quotes may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchform.operators import odds
from matchform.sources.sinks import VersionedTable


def _table(spark: SparkSession, target: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/extremes")


def merge_batch(target: str):
    """The step that merges one micro-batch of new quotes into the table below ``target``."""

    def merge(batch: DataFrame, epoch: int) -> None:
        table = _table(batch.sparkSession, target)
        stored, new = table.current(), odds.quote_extremes(batch)
        if stored is not None:
            merged = stored.agg(F.max("epoch")).first()[0]
            if merged is not None and merged >= epoch:
                # still run in full, since the stream saves the ids it has seen as its rows are read
                batch.write.format("noop").mode("overwrite").save()
                return
            new = odds.merge_extremes(stored.drop("epoch"), new)
        table.commit(new.withColumn("epoch", F.lit(epoch).cast("long")))

    return merge


def start_quote_stream(
    spark: SparkSession, landing: str, target: str, schema: T.StructType, available_now: bool = True
) -> StreamingQuery:
    """Start the stream from ``landing``; table and progress both live below ``target``."""
    quotes = odds.priced_quotes(spark.readStream.schema(schema).parquet(landing)).dropDuplicates(["quote_id"])
    writer = quotes.writeStream.foreachBatch(merge_batch(target)).option("checkpointLocation", f"{target}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_movement(spark: SparkSession, target: str) -> DataFrame:
    """One row per game, book and side with a priced quote so far."""
    return odds.odds_movement(_table(spark, target).current())
