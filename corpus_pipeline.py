"""From raw documents to packed training windows, stage by stage.

``STAGES`` lists (name, function). A function takes ``(spark, docs, data_dir)``. All but the last return
documents with the columns they came with; each result is written as Parquet and read by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import jaccard_join, language_id, packing, repeated_phrases, secret_scan
from matchform.llm.labelled import labelled_sample
from matchform.session import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or without a letter, and fill in missing languages if any are known to learn from."""
    model = language_id.fit(labelled_sample(docs, docs, "lang", per_label=4000))
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return written
    guess = F.nullif(language_id.identify("text", model, spark)["lang_pred"], F.lit(language_id.UNKNOWN))
    free = "_" + max(docs.columns, key=len)  # a name that no column has
    return written.withColumn(free, guess).withColumn("lang", F.coalesce("lang", F.col(f"`{free}`"))).select(*_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of similar ones, and one row of each document."""
    repeated = jaccard_join.similar_texts(docs).where("NOT kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*_columns(docs)).dropDuplicates(["doc_id"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    left = repeated_phrases.without_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    named = {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    return _with_text(left.select(*(named.get(c, F.col("carried")[c]).alias(c) for c in docs.columns)), F.col("text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return _with_text(docs, secret_scan.redacted("text", secret_scan.frequent_words(docs)))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the texts and place them in training windows of one language each; one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), by="lang")


def _columns(docs: DataFrame) -> list:
    """All columns, also those with a dot in their names."""
    return [F.col(f"`{c}`") for c in docs.columns]


def _with_text(docs: DataFrame, text) -> DataFrame:
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; results in between go to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = work_dir(spark, name)
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
