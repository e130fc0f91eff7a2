"""The quality classifier on held-out labels and odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmlake.llm import queries
from crmlake.llm.quality import WORD_ROWS, corpus_sums, neighbour_sums, quality_scores, text_rows, train_quality
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "sf0.01")


def test_held_out_labels_are_predicted(spark, folder):
    scores = queries.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held = scores.join(labels, "doc_id").where("held_out")
    n, right, low, low_right = held.agg(
        F.count("*"), F.sum((F.col("predicted") == F.col("quality")).cast("int")),
        F.sum(1 - F.col("quality")), F.sum(((F.col("quality") == 0) & (F.col("predicted") == 0)).cast("int")),
    ).first()
    assert n > 100 and right >= 0.97 * n and low_right >= 0.85 * low


def test_odd_texts_have_a_score(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), sample=300)
    texts = [None, "", "x", "\x00", "word " * 200_000, "A plain English sentence about the weather, which was fine.", "The report was short. It said little, but it said it well."]
    odd = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in odd.select("doc_id", quality_scores(odd, model).alias("score")).collect()}
    assert all(0 <= x <= 1 for x in scores.values())
    assert scores[5] > 0.5 and scores[6] > 0.5


def test_without_labels_every_score_is_a_half(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([(1, None), (None, 1), (9, 0)], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality_scores(docs, model)).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(quality_scores(docs.limit(0), model)).collect() == []


def test_words_of_unlabelled_documents_have_vectors(spark):
    texts = ["good plain words"] * 30 + ["seltene deutsche Worte"] * 30 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    model = train_quality(docs, spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int"))
    assert all(model.vectors[WORD_ROWS[word]].any() for word in "good plain words seltene deutsche Worte".split())
    for found, wanted in zip(corpus_sums(docs), neighbour_sums(map(text_rows, texts)), strict=True):
        assert np.array_equal(found, wanted)
