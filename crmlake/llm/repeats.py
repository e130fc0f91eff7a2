"""Periodic runs: stretches of words that repeat over and over, such as stuck generators and pasted menus.

A run is a stretch whose words repeat with a period, taken as far as the
repetition holds.  Every run has, for one of the two directions of ordering
words, a root: the longest word sequence from some place on that is smaller
than all of its own endings (a Lyndon word).  The first phase of Baier's
suffix sorting groups all places by exactly these sequences and so gives
their lengths.  Doing it under both orders and extending each root as far as
the repetition goes finds every run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import WORD

#: Words that are looked at together.
AT_ONCE = 1_000_000
RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(order: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of a sequence of whole numbers.

    Places begin in groups by their number.  From the greatest group down,
    each member points to the nearest earlier place in a lower group, whose
    word it prolongs; the places pointed to move up into new groups, by how
    many words they gained.
    """
    members: list[list[int]] = []
    group = [0] * len(order)
    by_number: dict[int, list[int]] = {}
    for place, number in enumerate(order):
        by_number.setdefault(number, []).append(place)
    for number in sorted(by_number):
        for place in by_number[number]:
            group[place] = len(members)
        members.append(by_number[number])
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    result = [0] * len(order)
    # Nearest place at or before each one whose group is still to come; -1 is kept at the end.
    nearest = [*range(len(order)), -1]
    current = len(members) - 1
    while current >= 0:
        inside = [place for place in members[current] if group[place] == current]
        for place in inside:
            nearest[place] = place - 1
            result[place] = length[current]
        gained: dict[int, int] = {}
        for place in inside:
            at = place - 1
            while nearest[at] != at:
                nearest[at] = nearest[nearest[at]]
                at = nearest[at]
            if at >= 0:
                gained[at] = gained.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, words in gained.items():
            moved.setdefault((words, group[place]), []).append(place)
        for words, old in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[words, old])
            length.append(length[old] + words * length[current])
            upper = above[old]
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return result


def _same(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading entries two sequences share."""
    size, at, step = min(len(one), len(other)), 0, 16
    while at < size:
        differ = one[at : at + step][: size - at] != other[at : at + step][: size - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 4
    return size


def find_runs(words: np.ndarray, min_length: int, min_periods: int) -> set[tuple[int, int, int]]:
    """Start, length and period of all runs in a sequence of word numbers."""
    found, reach = set(), {}
    for order in (words, words.max(initial=0) - words):
        lengths = np.array(lyndon_lengths(order.tolist()), np.int64)
        begins = np.arange(len(words))
        again = np.flatnonzero(begins + lengths < len(words))
        again = again[words[again] == words[again + lengths[again]]]
        for at, period in zip(again.tolist(), lengths[again].tolist(), strict=True):
            start, end = reach.get(period, (0, 0))
            if start <= at and at + period <= end:
                continue  # another root of a stretch that is known
            end = at + period + _same(words[at:], words[at + period :])
            start = at - _same(words[:at][::-1], words[: at + period][::-1])
            reach[period] = start, end
            if end - start >= max(min_length, min_periods * period):
                found.add((start, end - start, period))
    return found


def repetitive_parts(words: np.ndarray, documents: np.ndarray, min_length: int, min_periods: int) -> Iterator[np.ndarray]:
    """Places of the stretches that may hold a run; no run reaches out of one.

    Every word of a run occurs in it once for each period.  A word that is
    rarer than that in its stretch lies in no run and divides the stretch,
    until nothing changes any more.
    """
    places = np.arange(len(words))
    while len(places):
        breaks = (np.diff(places) > 1) | (np.diff(documents[places]) != 0)
        part = np.concatenate([[0], np.cumsum(breaks)])
        _, which, counts = np.unique(part * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        stays = (counts[which] >= min_periods) & (np.bincount(part)[part] >= min_length)
        if stays.all():
            yield from np.split(places, np.flatnonzero(breaks) + 1)
            return
        places = places[stays]


def runs_of_texts(texts: list[str | None], min_length: int, min_periods: int) -> pd.DataFrame:
    """The runs of every text in order of start and period, and the text with each run cut to its first period."""
    split = [re.findall(WORD, text or "") for text in texts]
    sizes = np.array([len(x) for x in split], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes)])
    numbers, _ = pd.factorize(np.array([word for text in split for word in text], object))
    documents = np.repeat(np.arange(len(texts)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for part in repetitive_parts(numbers, documents, min_length, min_periods):
        document = int(documents[part[0]])
        shift = int(part[0] - first[document])
        runs[document] += [(start + shift, length, period) for start, length, period in find_runs(numbers[part], min_length, min_periods)]
    collapsed = []
    for words, found in zip(split, runs, strict=True):
        found.sort(key=lambda run: (run[0], run[2]))
        if found:
            keep = np.ones(len(words), bool)
            for start, length, period in found:
                keep[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(keep)]
        collapsed.append(" ".join(words))
    named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
    return pd.DataFrame({"runs": named, "collapsed": collapsed})


def periodic_runs(docs: DataFrame, text: str = "text", min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs among the words of each whole text, and ``collapsed``.

    A run has at least ``min_length`` words and ``min_periods`` (two or more)
    full periods.  ``collapsed`` is the text's words, joined by single
    blanks, with only the first period of every run.  Words are numbered from
    0 and end at ASCII white space.  A null or blank text has no runs and
    collapses to an empty one.  Each row is judged alone, so repeated rows
    have equal results; columns of ``docs`` with these two names are replaced.
    """

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        parts, waiting, size = [], [], 0
        for x in texts:
            waiting.append(x)
            size += len(x or "") // 2 + 1  # a word and its blank take two characters at least
            if size >= AT_ONCE:
                parts.append(runs_of_texts(waiting, min_length, min_periods))
                waiting, size = [], 0
        parts.append(runs_of_texts(waiting, min_length, min_periods))
        return pd.concat(parts, ignore_index=True)

    result = found(F.col(f"`{text}`"))
    return docs.withColumns({"runs": result["runs"], "collapsed": result["collapsed"]})
