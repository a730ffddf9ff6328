"""Corpus jobs over a data folder: each takes ``(spark, folder)`` and returns one row per document or use.

A folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``embeddings`` (``vec_id``,
``embedding``) and ``benchmark`` (``item_id``, ``text``) as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    byte_bpe, embedding_duplicates, language_id, license_scan, mixing, personal_data, quality_classifier,
    quality_rules, ranked_search, repeated_passages, simhash, toxicity, vector_clusters,
)
from sensorlake.llm.storage import held_out, stored
from sensorlake.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def rank_file() -> str:
    """The byte-level BPE ranks in the folder of public vocabularies (``TOKENIZER_DIR``)."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current quality policy for every document."""
    entries = quality_rules.ledger(_table(spark, folder, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.BASE_RULES).alias("base_failed"),
        (~quality_rules.fails(quality_rules.POLICIES["v2"])).alias("kept"), "failures")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes, to verify an encoding run against its texts."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", byte_bpe.round_trip(F.col("text"), rank_file()).alias("found")).select("doc_id", "found.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in training order, with small sources repeated up to four times to balance the mix."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a classifier fitted on four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    vectors = stored(docs.select("doc_id", quality_classifier.statistics(F.col("text")).alias("x")))
    held = held_out(F.col("doc_id"), 5, 0)
    labels = _table(spark, folder, "labels")
    model = quality_classifier.fit(quality_classifier.training_rows(vectors.where(~held), labels))
    scored = vectors.select("doc_id", held.alias("held_out"), quality_classifier.score(F.col("x"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    counts = [_count(k).alias(f"n_{k}") for k in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first vector of each group is kept."""
    found = embedding_duplicates.linked_vectors(_table(spark, folder, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on three quarters of those with a known one."""
    docs = _table(spark, folder, "documents")
    held = held_out(F.col("doc_id"), 4, 2)
    model = language_id.fit(docs.where(~held), rank_file())
    found = docs.select("doc_id", held.alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held = held_out(F.col("doc_id"), 3, 1)
    model = toxicity.fit(docs.where(~held), _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find where a benchmark leaks into the corpus."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=20)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states: places of the fixed phrases, and labels of all rules."""
    found = license_scan.license_detections(_table(spark, folder, "documents"))
    starts, base = F.col("phrases.start"), F.col("phrases.label")

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"),
        listed(F.concat(base, F.col("detections.label"))).alias("labels"), license_scan.confidence(F.col("detections")).alias("score"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia of each cluster."""
    return vector_clusters.cluster_vectors(_table(spark, folder, "embeddings"), clusters=8, rounds=10)
