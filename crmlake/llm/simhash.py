"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints are compared around anchor points.  The anchors are a covering
code: two binary Golay codes of length 23 over the first 46 bits, which leave
no half farther than three bits from its own code word.  Two fingerprints
that differ in at most ``max_bits`` bits have a point half way between them,
and that point has an anchor.  So it is enough to copy every fingerprint to
the anchors within the covering radius plus half the threshold, rather than
the whole of it, and to compare the fingerprints of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import saved
from crmlake.llm.components import LocalGroups, connected_components

HALF = 23
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code.
GENERATOR = 0b110001110101
SEED = 42
HASHED_AT_ONCE = 100_000
COMPARED_AT_ONCE = 20_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of ``text`` as an unsigned integer; zero for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = list(zip(begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(spans), HASHED_AT_ONCE):
        part = spans[k : k + HASHED_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * ones > len(spans)).tolist())


def fingerprints(text: Column, shingle: int) -> Column:
    """The SimHash of each whole text over its ``shingle``-word runs, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    return hashed(text)


def _remainders(values: np.ndarray) -> np.ndarray:
    """``values``, polynomials over two elements, modulo the generator."""
    values = values.copy()
    for k in range(HALF - 1, 10, -1):
        values ^= np.where(values >> k & 1, GENERATOR << (k - 11), 0)
    return values


@lru_cache(maxsize=1)
def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the bits to flip to reach the code word; the remainder of each single bit."""
    bits = _remainders(1 << np.arange(HALF))
    flips = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for chosen in combinations(range(HALF), weight):
            flips[np.bitwise_xor.reduce(bits[list(chosen)])] = sum(1 << k for k in chosen)
    return flips, bits


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) of all anchors that each fingerprint is copied to, without repeats."""
    flips, bits = _corrections()
    reach = range((max_bits + 1) // 2 + 1)
    moves = [c for weight in reach for c in combinations(range(2 * HALF), weight)]
    keys = np.empty((len(prints), len(moves)), np.int64)
    mask = (1 << HALF) - 1
    halves = [(prints & mask).astype(np.int64), (prints >> np.uint64(HALF) & np.uint64(mask)).astype(np.int64)]
    rests = [_remainders(half) for half in halves]
    for k, move in enumerate(moves):
        words = []
        for side in (0, 1):
            own = [j - side * HALF for j in move if j // HALF == side]
            moved = np.int64(sum(1 << j for j in own))
            rest = np.int64(np.bitwise_xor.reduce(bits[own])) if own else np.int64(0)
            words.append(halves[side] ^ moved ^ flips[rests[side] ^ rest])
        keys[:, k] = words[0] | words[1] << HALF
    keys.sort(axis=1)
    fresh = np.ones(keys.shape, bool)
    fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(fresh)[0], keys[fresh]


def star_links(anchor: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by anchor, the row that stands for each row's group of linked rows.

    Compares every two rows of an anchor, one distance in the order after the
    other, and joins the groups of those within ``max_bits``.  The result is
    one entry per row, however many pairs are close.
    """
    groups = LocalGroups(len(anchor))
    left, apart = np.arange(len(anchor)), 1
    while len(left):
        left = left[left + apart < len(anchor)]
        left = left[anchor[left] == anchor[left + apart]]
        close = left[np.bitwise_count(prints[left] ^ prints[left + apart]) <= max_bits]
        groups.link(close, close + apart)
        apart += 1
    return groups.root


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of close fingerprints, enough to connect all that are linked.

    ``prints`` has an ``id`` and a ``print`` column, each fingerprint once.
    """

    def spread(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), COMPARED_AT_ONCE):
                part = batch.iloc[k : k + COMPARED_AT_ONCE]
                row, anchor = anchors(part["print"].to_numpy(np.int64).view(np.uint64), max_bits)
                yield pd.DataFrame({"anchor": anchor, "id": part["id"].to_numpy()[row], "print": part["print"].to_numpy()[row]})

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            ids = rows["id"].to_numpy()
            root = star_links(rows["anchor"].to_numpy(), rows["print"].to_numpy(np.int64).view(np.uint64), max_bits)
            joined = np.flatnonzero(root != np.arange(len(root)))
            return pd.DataFrame({"a": ids[joined], "b": ids[root[joined]]})

        rest: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["anchor"].iloc[-1]
            cut = int(np.searchsorted(batch["anchor"].to_numpy(), last))
            if cut:  # an anchor before the last one ends in this batch
                yield links(pd.concat([*rest, batch.iloc[:cut]], ignore_index=True))
                rest = []
            elif rest and rest[-1]["anchor"].iloc[-1] != last:
                yield links(pd.concat(rest, ignore_index=True))
                rest = []
            rest.append(batch.iloc[cut:])
        if rest:
            yield links(pd.concat(rest, ignore_index=True))

    copies = prints.where("id is not null").select("id", "print").mapInPandas(spread, "anchor long, id long, print long")
    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, print, component_id) of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest key reachable over
    links.  Texts without a word, null ones included, share fingerprint zero.
    Documents with equal fingerprints are one node, so a large group of
    copies costs no more than one document.  Rows with a null key get the
    component of their fingerprint's other documents, or null.
    """
    prints = saved(docs.select(F.col(f"`{key}`").alias("id"), fingerprints(F.col(f"`{text}`"), shingle).alias("print")))
    distinct = saved(prints.groupBy("print").agg(F.min("id").alias("id")))
    groups = connected_components(link_fingerprints(distinct, max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "print", "left").select(F.col("id").alias(key), "print", "component_id")
