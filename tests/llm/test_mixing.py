"""Targets, quotas and the words that a mix takes."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from crmlake.llm.mixing import first_words, mix_sources, mixed_documents, share_targets, split_quotas


def test_targets_add_up_and_stop_at_the_bound():
    assert share_targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert share_targets([10, 1000, 1000], [5, 2, 1], 3) == pytest.approx([30, 1320, 660])
    assert share_targets([0, 7], [5, 2], 3) == pytest.approx([0, 7])
    assert share_targets([], [], 3) == [] and share_targets([0], [1], 3) == [0]


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 10, 0, 333])
    shards = split_quotas(quotas, 7, np.random.default_rng(0))
    assert shards.sum(0).tolist() == quotas.tolist()
    assert max(shards.sum(1)) - min(shards.sum(1)) <= 3


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    rows = [(k, draw.choice(["a", "a", "a", "B", "c", "é", None]), " ".join(["w"] * draw.randrange(0, 200)), 1) for k in range(800)]
    return spark.createDataFrame(rows + [(900, "a", None, 1), (901, "only", "one\nlong " * 20_000, 1), (None, "a", "x y", 1)], "doc_id long, source string, text string, size int")


def test_each_source_meets_its_target(docs):
    mix = mix_sources(docs, lambda k: (5, 2, 1)[k % 3]).collect()
    assert len(mix) == docs.count()
    by = {}
    for r in mix:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        taken = sum(t.words for t in r.takes)
        assert r["size"] == words and taken <= 3 * words
        each = by.setdefault(r.source, [0, 0, r.target, r.source_size])
        each[0] += taken
        each[1] += words
    for taken, size, target, source_size in by.values():
        assert size == source_size and abs(taken - target) <= 0.01 * target + 3
    again = {r.doc_id: r.takes for r in mix_sources(docs.repartition(5), lambda k: (5, 2, 1)[k % 3]).collect()}
    assert again == {r.doc_id: r.takes for r in mix}


def test_documents_of_the_mix(docs):
    mix = mix_sources(docs, lambda k: 1, shards=4)
    out = mixed_documents(mix, ["doc_id", "source", "text"]).collect()
    taken = {}
    for r in out:
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len((r.text or "").split())
    assert taken == {r.doc_id: sum(t.words for t in r.takes) for r in mix.collect() if r.takes}
    assert first_words("  a b\nc d", 3) == "  a b\nc" and first_words("a", 5) == "a" and first_words("a", 0) == ""


def test_no_documents(docs):
    assert mix_sources(docs.limit(0), lambda k: 1).collect() == []
