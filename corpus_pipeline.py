"""From raw documents to token ids: quality filter, near-duplicates, personal data, source mix, encoding.

Each stage takes ``(spark, docs, folder)`` and returns the documents for the
next one; the last returns token ids. Between stages the documents are written
to shared storage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import byte_bpe, jobs, mixing, personal_data, quality_classifier, simhash
from sensorlake.llm.storage import stored
from sensorlake.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts (score 0.3 or more), fitted on the labelled ones."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    vectors = docs.select("doc_id", quality_classifier.statistics(F.col("text")).alias("x"))
    model = quality_classifier.fit(quality_classifier.training_rows(vectors, labels))
    return docs.where(quality_classifier.score_text(F.col("text"), model) >= 0.3)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in three bits or fewer."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=3)


def personal_data_masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = personal_data.without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources repeated towards equal weights.

    Rows are numbered first, as ids can be missing or repeated; the numbers are
    stored because they would change if a lost task were run again.
    """
    numbered = stored(docs.withColumn("row_number", F.monotonically_increasing_id()))
    uses = mixing.mix_sources(numbered, id_col="row_number").select("row_number")
    return numbered.join(uses, "row_number").select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    ids = docs.select("doc_id", "source", byte_bpe.encode(F.col("text"), jobs.rank_file()).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", first_of_near_duplicates),
    ("personal data", personal_data_masked),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
