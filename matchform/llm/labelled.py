"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Range of the hashes that order the keys.
_PLACES = 1 << 40


def held_out(key: str | Column, folds: int = 5) -> Column:
    """True for the fixed fifth of rows that no model learns from, by the CRC-32 of the key's text."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % folds == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_label: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(label, text) of at most ``per_label`` rows of each label value, spread evenly over the keys.

    The rows are those with the smallest hash of the key, so that the choice does not depend on the
    order or partitioning of the input. Rows with a NULL key or label are left out, a NULL text counts
    as empty. The chosen keys are few and are broadcast; only their texts leave the scan.
    """
    known = (
        labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
        .where(F.col("key").isNotNull() & F.col("label").isNotNull() & ~held_out("key"))
        .withColumn("place", F.pmod(F.xxhash64("key"), F.lit(_PLACES)))
    )
    # A common label first loses the keys whose place is clearly too high, so no task ranks all its rows.
    counts = known.groupBy("label").agg(F.count("*").alias("rows"))
    near = known.join(counts, "label").where(
        F.col("place") <= F.lit(_PLACES) * (1.5 * per_label + 100) / F.col("rows")
    )
    order = Window.partitionBy("label").orderBy("place", "key")
    chosen = (
        near.dropDuplicates(["key"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_label)
        .select("key", "label")
    )
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "key").select("key", "label", "text")
