"""Jobs over the corpus tables: each takes ``(spark, data_dir)`` and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    corpus_ratio, jaccard_join, language_id, negative_windows, packing, piece_codec, pivot_index, quality_votes,
    repeated_phrases, secret_scan, token_alignment, toxicity, uniform_threshold,
)
from .labelled import held_out, labelled_sample


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each fixed format, and the places of all.

    A place reads ``kind:start:end`` in code points. ``base_sha256`` is the digest of the places of
    fixed format alone, ``n_guess`` counts the hard-to-guess values found beside them.
    """

    def places(found: str) -> Column:
        return F.concat_ws(",", F.transform(found, lambda f: F.concat_ws(":", f.kind, f.start.cast("string"), f.end.cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f.kind == kind)).cast("long")

    docs = _table(spark, data_dir, "documents")
    scanned = docs.select("doc_id", secret_scan.secrets("text", secret_scan.frequent_words(docs)).alias("found"))
    return scanned.withColumn("base", F.filter("found", lambda f: f.kind != "guess")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(places("base"), 256).alias("base_sha256"),
        places("found").alias("spans"),
        count("guess").alias("n_guess"),
    )


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the 32k merge-type model, with digests of the ids and of the decoded text."""
    docs = _table(spark, data_dir, "documents")
    coded = piece_codec.encode_and_decode(docs, _tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training windows of at most 1,024 tokens."""
    docs = _table(spark, data_dir, "documents")
    packed = packing.pack(docs, _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context_size", "step_id",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 0.8 of their word 5-grams: number of links, group and the one to keep."""
    return jaccard_join.similar_texts(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from up to 4,000 labelled documents a language."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(labelled_sample(docs, docs, "lang", per_label=4000))
    guess = language_id.identify("text", model, spark)
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", "guess.*"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from up to 6,000 labelled documents a class."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(labelled_sample(docs, labels, "toxic", per_label=6000))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote of the nearest labelled documents on quality, from up to 2,000 labelled documents a class."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality_votes.fit(labelled_sample(docs, labels, "quality", per_label=2000))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_votes.votes("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality_rules(spark: SparkSession, data_dir: str, threshold: float = -0.25) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules.

    A document fails outright with under 20 words or when over 30 % of its words lie in repeated
    runs. The others are kept if their n-grams are not clearly rarer in the texts of trusted quality
    than in the corpus as a whole.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    # merged at every size: the labels of a large corpus are too many to send to each task
    trusted = docs.select("doc_id", "text").join(labels.where("quality = 1").select("doc_id").hint("merge"), "doc_id", "left_semi")
    ratio = corpus_ratio.log_ratio(corpus_ratio.gram_counts(trusted), corpus_ratio.gram_counts(docs))
    measured = docs.select("doc_id", corpus_ratio.text_statistics("text", ratio, spark).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("log_ratio") >= threshold)).alias("kept"), "log_ratio",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.98: number of links, group and the one to keep."""
    return pivot_index.near_duplicates(_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in every document once passages of 13 words or more that an earlier document has are removed."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_phrases.without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by inner product."""
    return uniform_threshold.top_k(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding and each of its five best matches of its label: ten close rows of other labels.

    Every seventh embedding first moves on to the next of the ten labels, so that some close neighbours differ in label.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negative_windows.hard_negatives(_table(spark, data_dir, "embeddings").withColumn("label", moved), "vec_id % 100 = 0")


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    files = (_tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return token_alignment.link_statistics(_table(spark, data_dir, "documents"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"
    )
