"""Removing repeated lines, against comparing all lines."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from crmlake.llm import line_dedup
from crmlake.llm.common import FREE_SHUFFLES, saved
from crmlake.llm.line_dedup import dedup_lines


def word(draw):
    return "w" + "".join(draw.choice("abcdefghij") for _ in range(3))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def near(a, b, edits):
    """Whether two lines with the same numbers differ in at most ``edits`` characters, or in few words for their length."""
    if re.findall(r"\d+", a) != re.findall(r"\d+", b):
        return False
    if abs(len(a) - len(b)) <= edits and distance(a, b) <= edits:
        return True
    x, y = (re.findall(r"[\u4e00-\u9fff]|[^\x20\x09-\x0D\u4e00-\u9fff]+", line) for line in (a, b))
    longer = max(len(x), len(y))
    most = 0 if longer < 10 else max(1, longer // 8 - 1)
    return abs(len(x) - len(y)) <= most and distance(x, y) <= most


def plain(rows, edits, min_words):
    """Text without each line that repeats an earlier one, or nearly repeats one that is near to none before it."""
    lines = {}
    for key, text in sorted((r for r in rows if r[0] is not None and r[1] is not None)):
        for number, line in enumerate(text.split("\n")):
            bare = line.strip(" \t\n\x0b\x0c\r")
            if len(re.findall(r"[^\x20\x09-\x0D]+", bare)) >= min_words:
                lines.setdefault(bare, []).append((key, number))
    gone = {place for places in lines.values() for place in places[1:]}
    firsts = sorted((places[0], line) for line, places in lines.items())
    heads = []
    for k, (_, line) in enumerate(firsts):
        if not any(near(line, other, edits) for _, other in firsts[:k]):
            heads.append(line)
        elif any(near(line, other, edits) for other in heads):
            gone |= set(lines[line])
    return {
        key: text if key is None or text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (key, n) not in gone)
        for key, text in rows
    }


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_lines_are_removed_as_by_comparing_all(spark, edits):
    draw = random.Random(edits)
    base = [" ".join(draw.choice(["ab", "b", "cde", "é", "漢字", "f,"]) for _ in range(draw.randrange(1, 12))) for _ in range(60)]

    def line():
        text = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 0, 1, 1, 2, 3, 4])):
            at = draw.randrange(len(text) + 1)
            text[at : at + draw.choice([0, 1])] = draw.choice(["", "x", "ab"])
        return draw.choice(["", " "]) + "".join(text)

    rows = [(k, "\n".join(line() for _ in range(draw.randrange(6)))) for k in range(90)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (None, rows[0][1]), (203, "one two three four five " * 5000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, gone_number string")
    found = {r.doc_id: r for r in dedup_lines(docs, edits=edits, min_words=3, near_chars=0).collect()}
    assert {k: r.text for k, r in found.items()} == plain(rows, edits, 3)
    assert all(r.n_lines - r.n_removed == (r.text.count("\n") + 1 if r.text else r.n_lines - r.n_removed) for r in found.values() if r.text)


def test_no_documents(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_lines_with_changed_words_are_removed_as_by_comparing_all(spark):
    draw = random.Random(5)
    base = [[word(draw) for _ in range(size)] for size in (9, 10, 11, 15, 16, 22, 23, 24, 25, 31, 32, 40, 64, 90)]

    def line():
        words = list(draw.choice(base))
        for _ in range(draw.randrange(len(words) // 8 + 2)):
            at = draw.randrange(len(words))
            words[at : at + draw.choice([0, 1, 1])] = draw.choice([[], ["new"], [word(draw)]])
        return " ".join(words)

    rows = [(k, line()) for k in range(150)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == plain(rows, 1, 1)


def test_short_lines_and_lines_without_blanks(spark):
    long = "今天天气很好我们一起去公园散步然后回家吃饭"
    rows = [(1, f"Menu\n\nYes\n{long}"), (2, f"Menu\n\nYet\n{long}"), (3, f"new\n{long.replace('公园', '海边')}"), (4, long.replace("公", "花"))]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "\nYet", 3: f"new\n{long.replace('公园', '海边')}", 4: ""}


def test_rows_with_one_id_lose_only_their_own_lines(spark):
    rows = [(1, "Common line here\nOnly in the first"), (2, "Nothing like it\nCommon line here"), (2, "Common line here\nFound nowhere else")]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found) == ["Common line here\nOnly in the first", "Found nowhere else", "Nothing like it"]


def test_a_removed_line_is_near_one_that_stays(spark):
    rows = [(1, "the cat sat there"), (2, "the bat sat there"), (3, "the bat sat where"), (4, "the bad sat where")]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "", 3: rows[2][1], 4: rows[3][1]}


def test_lines_with_other_numbers_stay(spark):
    rows = [(k, f"Total for the year {2018 + k}: {k}00 dollars, as the board of the company agreed in its last meeting") for k in range(5)]
    found = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == rows


def test_other_columns_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a b", 77, "x", "y"), (2, "a b", 78, "x", "y")], "doc_id long, text string, n_lines int, lines string, body string")
    found = dedup_lines(docs, counts=False)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "a b", 77, "x", "y"), (2, "", 78, "x", "y")]


def test_stored_steps_leave_no_shuffle_files(spark):
    """Steps follow each other on the same disks, so what a finished one shuffled has to go before the next one starts."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString(",").split(",") if "shuffle_" in name}

    before, setting = shuffled(), spark.conf.get(FREE_SHUFFLES)
    kept = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("part")).count())
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() - before == set()
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert kept.count() == 7


def test_shared_keys_are_found_alike_when_they_are_too_many_to_send(spark, monkeypatch):
    rows = [(k, f"the {animal} sat on the mat\nthe committee met and talked about {animal} food for a very long time") for k, animal in enumerate(["cat", "bat", "dog", "hen"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sent = sorted(map(tuple, dedup_lines(docs).collect()))
    monkeypatch.setattr(line_dedup, "SENT_KEYS", 0)
    assert sorted(map(tuple, dedup_lines(docs).collect())) == sent
    assert {key: text for key, text, *_ in sent} == plain(rows, 1, 1)
