"""Line rules and text counts against a plain-Python version."""

from __future__ import annotations

import random
import re

from crmlake.llm.line_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The committee met on Tuesday, and after a long debate it agreed to the plan."


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = {}
    for k in range(len(words) - 2):
        runs.setdefault(tuple(words[k : k + 3]), []).append(k)
    repeated = {k + j for places in runs.values() if len(places) > 1 for k in places for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def run(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, N_WORDS string")
    return {r.doc_id: r for r in clean_lines(docs).collect()}


def test_counts(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "a a a a", "x y z 1 x y z", "\n\nq\nq\n q\n", "漢 😀 é|é\x0b#", "       ", "ab " * 30_000]
    texts += [draw.choice(" \n").join(draw.choice("abcdé|<") for _ in range(draw.randrange(60))) for _ in range(200)]
    found = run(spark, texts)
    for k, text in enumerate(texts):
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), repr(text)[:80]


def test_bad_lines_go_and_take_bad_documents_with_them(spark):
    menu, noise = "Home | News | Sport | Weather | Contact", "BUY!! NOW!! CHEAP!! OFFERS!! HERE!!"
    texts = [
        "\n".join([PROSE] * 3), "\n".join([PROSE, menu, PROSE, "All rights reserved."]), "\n".join([PROSE, *[noise, menu] * 4]), None,
        "A short heading\n" + PROSE, "word " * 80, PROSE + " She said all rights reserved by law were hers, and nobody objected to it.",
    ]
    found = run(spark, texts)
    assert found[1].cleaned == f"{PROSE}\n{PROSE}"
    assert {k: r.lines_pass for k, r in found.items()} == {0: True, 1: True, 2: False, 3: True, 4: True, 5: False, 6: True}
    assert all(found[k].cleaned == texts[k] for k in (0, 4, 6))
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
