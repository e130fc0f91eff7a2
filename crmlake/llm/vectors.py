"""Near-duplicate embeddings by counting collisions on random projections.

Two vectors with a high cosine lie close together on every line that both are
projected onto.  A pair is compared exactly only when enough of its
projections fall into the window around one of them.  To avoid opening
windows over all vectors, projections are cut into cells and grouped into
bands: the windows of a vector only reach the vectors in its own cell of some
band.  The number of projections in a band follows the number of vectors, so
cells stay small, and the number of bands follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import saved
from crmlake.llm.components import LocalGroups, connected_components

#: A cell's width and a window's half width, in distances of a pair exactly at the threshold.
CELL, WINDOW = 4.0, 2.0
#: Vectors wanted in a cell on average, and the most lines on which a pair's collisions are counted.
CELL_SIZE, COUNTED = 50, 32
SEED = 20_240


class Projections:
    """Random lines for unit vectors, with what follows from the threshold and the wanted recall."""

    def __init__(self, rows: int, cosine: float, recall: float) -> None:
        self.cosine, self.distance = cosine, math.sqrt(max(2 - 2 * cosine, 1e-9))
        width = CELL * self.distance
        same = 1 - math.sqrt(2 / math.pi) / CELL  # a pair at the threshold shares a cell on one line
        apart = min(0.9, width / (2 * math.sqrt(math.pi)))  # two unrelated vectors do
        self.width = width
        self.lines = max(1, math.ceil(math.log(max(rows / CELL_SIZE, 1.01)) / -math.log(apart)))
        self.bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(same**self.lines))))
        # Of the counted lines, a pair at the threshold collides on about this share; three deviations less loses one in a thousand.
        inside, total = math.erf(WINDOW / math.sqrt(2)), min(COUNTED, self.lines * self.bands)
        self.least = max(0, math.floor(total * inside - 3 * math.sqrt(total * inside * (1 - inside))))

    def project(self, units: np.ndarray) -> np.ndarray:
        random = np.random.default_rng([SEED, units.shape[1]])
        return units @ random.standard_normal((units.shape[1], self.lines * self.bands))

    def cells(self, projected: np.ndarray) -> np.ndarray:
        """A number for each vector's cell in each band."""
        random = np.random.default_rng([SEED, 1])
        shift = random.uniform(0, self.width, self.lines * self.bands)
        steps = np.floor((projected + shift) / self.width).astype(np.int64).reshape(len(projected), self.bands, self.lines)
        factors = random.integers(1, 2**62, self.lines, np.int64) | 1
        return (steps * factors).sum(2) * 31 + np.arange(self.bands)


def unit_vectors(vectors: Iterable) -> np.ndarray:
    """Rows scaled to length one in double precision; the caller passes finite vectors of one size that aren't zero."""
    rows = np.stack([np.asarray(x, np.float64) for x in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for a vector whose components are all finite and not all zero."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _count_links(rows: pd.DataFrame, lines: Projections) -> pd.DataFrame:
    """Of rows sorted by cell: each linked row's number of partners here, and the first row of its group."""
    units = unit_vectors(rows["vector"])
    weights, ids, cell = rows["copies"].to_numpy(), rows["id"].to_numpy(), rows["cell"].to_numpy()
    projected = lines.project(units)
    cells, band = lines.cells(projected), rows["band"].to_numpy()
    projected = projected[:, :COUNTED].astype(np.float32)
    window = WINDOW * lines.distance
    links, groups = np.zeros(len(rows), np.int64), LocalGroups(len(rows))
    left, apart = np.arange(len(rows)), 1
    while len(left):
        left = left[left + apart < len(rows)]
        left = left[cell[left] == cell[left + apart]]
        for k in range(0, len(left), 50_000):
            a = left[k : k + 50_000]
            b = a + apart
            a = a[(np.abs(projected[a] - projected[b]) <= window).sum(1) >= lines.least]
            b = a + apart
            a = a[np.einsum("ij,ij->i", units[a], units[b]) >= lines.cosine]
            b = a + apart
            # A pair that also shares an earlier band's cell is counted there.
            met = (cells[a] == cells[b]).argmax(1) == band[a]
            a, b = a[met], b[met]
            np.add.at(links, a, weights[b])
            np.add.at(links, b, weights[a])
            groups.link(a, b)
        apart += 1
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "other": ids[groups.root[linked]]})


def near_vectors(
    vectors: DataFrame, cosine: float = 0.95, recall: float = 0.99, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    Two rows are linked when the cosine of their vectors, in double
    precision, is at least ``cosine``.  ``recall`` is the share of links found
    for pairs exactly at the threshold; closer pairs are found more surely,
    and none below it is linked.  Null, empty and zero vectors and those with
    null, infinite or NaN components link with nothing; only vectors of one
    size are compared.  Equal vectors are compared once for all their rows.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    rows = rows.withColumn("ok", usable(F.col("vector")))
    digest = [F.when(F.col("ok"), F.xxhash64(F.lit(k), "vector")).alias(f"h{k}") for k in (0, 1)]
    members = rows.select("id", *digest)
    classes = saved(rows.where("ok").select("id", "vector", *digest).groupBy("h0", "h1").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    ))
    lines = Projections(classes.count(), cosine, recall)

    def spread(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                cells = lines.cells(lines.project(unit_vectors(part["vector"]))) * 1009 + size
                for band in range(lines.bands):
                    yield part.assign(cell=cells[:, band], band=band)[["cell", "band", "id", "copies", "vector"]]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            cell = batch["cell"].to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut or (rest and rest[-1]["cell"].iloc[-1] != cell[-1]):
                yield from counted(pd.concat([*rest, batch.iloc[:cut]], ignore_index=True))
                rest = []
            rest.append(batch.iloc[cut:])
        if rest:
            yield from counted(pd.concat(rest, ignore_index=True))

    def counted(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, part in rows.groupby(rows["vector"].map(len)):
            yield _count_links(part.reset_index(drop=True), lines)

    copies = classes.where("id is not null").select("id", "copies", "vector").mapInPandas(
        spread, f"cell long, band int, id long, copies long, vector {dict(rows.dtypes)['vector']}"
    )
    found = saved(copies.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, "id long, links long, other long"))
    groups = connected_components(found.select("id", "other"))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.select("h0", "h1", "copies", F.col("id").alias("first")).join(
        totals.withColumnRenamed("id", "first"), "first", "left"
    ).join(groups.withColumnRenamed("node", "first"), "first", "left")
    return members.join(known, ["h0", "h1"], "left").select(
        F.col("id").alias(key),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component", "first", "id").alias("component_id"),
    ).withColumn("kept", F.col(key) == F.col("component_id"))
