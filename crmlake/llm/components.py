"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import saved


class LocalGroups:
    """Groups of linked rows within one task; ``root`` has the first row of each row's group."""

    def __init__(self, rows: int) -> None:
        self.root = np.arange(rows)

    def _top(self, row: int) -> int:
        while self.root[row] != row:
            self.root[row] = self.root[self.root[row]]
            row = int(self.root[row])
        return row

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the groups of rows ``a`` and ``b``, pair by pair."""
        apart = self.root[a] != self.root[b]
        if not apart.any():
            return
        for i, j in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            i, j = self._top(i), self._top(j)
            self.root[max(i, j)] = min(i, j)
        while not np.array_equal(self.root, above := self.root[self.root]):
            self.root = above


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two id columns), component being the smallest id reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, over to its smallest neighbour.  The
    number of rounds grows with the logarithm of the graph, each round is a
    grouped minimum and a join, and no step gathers a node's neighbours in
    one place.  Links with a null end and links of a node to itself are
    ignored; an empty table gives an empty result.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    pairs = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = _state(pairs)
    while state[0]:
        both = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest.select("u", F.col("low").alias("v")))
        pairs = saved(small.where("u <> v").distinct())
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots).distinct()


def _state(pairs: DataFrame) -> tuple:
    """A fingerprint of the set of links: their number and two order-free sums."""
    low, high = F.xxhash64("u", "v").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(F.xxhash64("u", "v"), 32)
    return tuple(pairs.agg(F.count("*"), F.sum(low), F.sum(high)).first())
