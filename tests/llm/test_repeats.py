"""Periodic runs against the definition, tried for every stretch."""

from __future__ import annotations

import random

import numpy as np

from crmlake.llm.repeats import find_runs, lyndon_lengths, periodic_runs, runs_of_texts


def plain_lyndon(order):
    def smallest(word):
        return all(word < word[k:] for k in range(1, len(word)))
    return [max(n for n in range(1, len(order) - k + 1) if smallest(order[k : k + n])) for k in range(len(order))]


def plain_runs(words, min_length, min_periods):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_periods * period):
                found.setdefault((start, end - start), period)  # the smallest comes first
            start = end - period + 1
    return {(start, length, period) for (start, length), period in found.items()}


def sequences(count, longest, seed):
    draw = random.Random(seed)
    for _ in range(count):
        words = [draw.randrange(draw.choice((1, 2, 3, 6))) for _ in range(draw.randrange(longest))]
        if words and draw.random() < 0.6:
            begin = draw.randrange(len(words))
            words = words[:begin] + words[begin : begin + draw.randrange(1, 6)] * draw.randrange(2, 8) + words[begin:]
        yield words


def test_lyndon_lengths():
    for order in [[], [0], [0, 0, 0], [2, 1, 0], [0, 1, 2], *sequences(600, 14, 1)]:
        assert lyndon_lengths(order) == plain_lyndon(order), order


def test_every_run_is_found():
    for words in sequences(1500, 40, 2):
        for length, periods in ((2, 2), (6, 4)):
            assert find_runs(np.array(words, np.int64), length, periods) == plain_runs(words, length, periods), words


def test_runs_of_texts_and_what_is_left():
    draw = random.Random(3)
    texts = [None, "", " \n", "a", *(" ".join(f"w{x}" for x in words) for words in sequences(400, 60, 4))]
    texts += [draw.choice(texts) for _ in range(20)]
    found = runs_of_texts(texts, 6, 4)
    for text, runs, collapsed in zip(texts, found["runs"], found["collapsed"], strict=True):
        words = (text or "").split()
        want = plain_runs(words, 6, 4)
        assert [(r["start"], r["period"]) for r in runs] == sorted((s, p) for s, _, p in want)
        assert {tuple(r.values()) for r in runs} == want
        gone = {k for s, n, p in want for k in range(s + p, s + n)}
        assert collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_a_table_with_odd_rows(spark):
    menu = "Home Shop Help " * 5
    rows = [(1, None), (2, ""), (3, f"Start {menu}end"), (3, f"Start {menu}end"), (None, "no no no no no no"), (4, "x\u00a0y " * 9), (5, "far " * 300_000)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, period string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.period) for r in periodic_runs(docs).collect()]
    menu_row = (3, [(1, 15, 3)], "Start Home Shop Help end", "kept")
    assert sorted(found, key=str) == sorted([
        (1, [], "", "kept"), (2, [], "", "kept"), menu_row, menu_row, (None, [(0, 6, 1)], "no", "kept"),
        (4, [(0, 9, 1)], "x\u00a0y", "kept"), (5, [(0, 300_000, 1)], "far", "kept"),
    ], key=str)
    assert periodic_runs(docs.limit(0)).collect() == []
