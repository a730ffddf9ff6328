"""Classifiers on held-out documents, and on tables without anything to learn from."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import jobs, language_id, quality_classifier, toxicity


@pytest.fixture()
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def accuracy(spark, folder, scored, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull())
    return scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_held_out_accuracy(spark, folder):
    assert accuracy(spark, folder, jobs.document_quality(spark, folder), "quality") > 0.95
    assert accuracy(spark, folder, jobs.document_toxicity(spark, folder), "toxic") > 0.9
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_language(spark, folder).where("held_out").join(languages, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.98 * found.count()


def test_nothing_to_learn_from(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = docs.select("doc_id", quality_classifier.statistics(F.col("text")).alias("x"))
    model = quality_classifier.fit(quality_classifier.training_rows(vectors, labels))
    assert model is None
    scores = docs.select(quality_classifier.score_text(F.col("text"), model), toxicity.score(
        F.col("text"), toxicity.fit(docs, labels))).distinct().collect()
    assert [tuple(r) for r in scores] == [(0.5, 0.0)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")), path) is None


def test_texts_without_letters_have_no_language(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model = language_id.fit(docs.withColumn("lang", F.lit("xx")), path)
    found = {r["doc_id"]: r["l"]["lang"] for r in docs.select("doc_id", language_id.predict(F.col("text"), model).alias("l")).collect()}
    assert [found[i] for i in range(4)] == ["und", "und", "und", "xx"]


def test_disguises_are_folded():
    assert toxicity.fold("1D10T") == toxicity.fold("idiot") == toxicity.fold("Ídіоt")
