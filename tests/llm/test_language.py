"""Language prediction against a plain context model, and on texts it didn't learn from."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crmlake.llm import language, queries
from crmlake.llm.language import ORDER, LanguageModel, learn_languages, predict_languages

# Texts made up for the tests.
ENGLISH = ["the cat sat on the mat and the dog lay there", "there is nothing that the other one has not", "this and that, these and those"]
GERMAN = ["der Hund liegt auf der Matte und die Katze auch", "nichts ist so schön wie ein Tag im Schnee", "dieses und jenes über Straßen"]


def plain_bits(learned: list[str], text: str) -> float:
    """The cost of a text by the rules of the model, one byte and one context at a time."""
    after = defaultdict(Counter)
    for known in learned:
        data = b"\n" * ORDER + known.encode()
        for at in range(ORDER, len(data)):
            for length in range(ORDER + 1):
                after[data[at - length : at]][data[at]] += 1
    total, data = 0.0, b"\n" * ORDER + text.encode()
    for at in range(ORDER, len(data)):
        ruled_out = set()
        for length in range(ORDER, -1, -1):
            context = data[at - length : at]
            if context not in after:
                continue
            open_to = {byte: n for byte, n in after[context].items() if byte not in ruled_out}
            whole = sum(open_to.values()) + len(open_to)
            if data[at] in open_to:
                total += math.log2(whole / open_to[data[at]])
                break
            if open_to:
                total += math.log2(whole / len(open_to))
            ruled_out |= set(after[context])
        else:
            total += math.log2(256 - len(ruled_out))
    return total


def learn(spark, rows, **bounds):
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), **bounds)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    texts = [(x, "en") for x in ENGLISH] + [(x, "de") for x in GERMAN]
    return learn(spark, [(k, text, lang) for k, (text, lang) in enumerate(texts)] + [(90, "ignored", None), (91, None, "en"), (None, "ignored", "en")])


def test_costs_equal_a_plain_context_model(model, monkeypatch):
    draw = random.Random(1)
    texts = ["", "a", "the", "der Schnee", "漢字 und the", "\x00\x01", *("".join(draw.choice("theandr ü\n") for _ in range(draw.randrange(60))) for _ in range(40))]
    want = [[plain_bits(GERMAN, x), plain_bits(ENGLISH, x)] for x in texts]
    assert model.names == ["de", "en"]
    assert np.allclose(model.code_lengths(texts), want)
    monkeypatch.setattr(language, "AT_ONCE", 7)  # long texts are looked at in parts
    assert np.allclose(model.code_lengths(texts), want)


def test_probabilities_of_all_next_bytes_add_up(model):
    for before in (b"the ", b"zqzq", b"\xff\xfe e"):
        runs = (int.from_bytes(before[-ORDER:], "big") << 8) + np.arange(256)
        for tree in model.trees:
            assert np.exp2(-tree.bits(runs)).sum() == pytest.approx(1)


def test_odd_texts_and_clashing_columns(spark, model):
    texts = [None, "", "12 + 34 = 46 !", "the cat", "der Hund", "the cat", "the dog and " * 20_000]
    docs = spark.createDataFrame([(k, x, "x", 7) for k, x in enumerate(texts)], "doc_id long, text string, score string, runs int")
    rows = predict_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "en", "de", "en", "en"]
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].score == 0 and rows[6].score == pytest.approx(1)
    assert {r.runs for r in rows} == {7} and rows[3].score == rows[5].score
    assert predict_languages(docs.limit(0), model).collect() == []


def test_sample_is_bounded_and_shared_between_languages(spark):
    rows = [(k, "common words " * 3, "big") for k in range(300)] + [(1000 + k, "rare words", "small") for k in range(3)] + [(k, "common words " * 3, "big") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs, sample=8)
    assert model.names == ["big", "small"]
    totals = {name: tree.levels[0].counts.sum() for name, tree in zip(model.names, model.trees, strict=True)}
    assert totals == {"big": 5 * 39, "small": 3 * 10}
    assert learn_languages(docs, longest=5).names == []


def test_nothing_learned(spark):
    model = learn(spark, [])
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert predict_languages(docs, model).select("lang_pred", "score").collect() == [("und", 0.0)]


def test_texts_held_out_are_recognised(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null")
    aside = F.col("doc_id") % 4 == 0
    rows = predict_languages(docs.where(aside), learn_languages(docs.where(~aside))).collect()
    assert len(rows) > 20
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)


def test_query_scores_documents_it_did_not_learn_from(spark, small_dir):
    found = queries.document_languages(spark, small_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    aside = [r for r in rows if r.held_out]
    assert 0.1 < len(aside) / len(rows) < 0.4
    assert sum(r.lang_pred == r.lang for r in aside) >= 0.95 * len(aside)
