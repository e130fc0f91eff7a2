"""A quality classifier on word vectors, trained on labelled documents.

Word vectors come from random indexing: every word has a fixed sparse vector
of random signs, and a word's own vector is the sum of those of its
neighbours in all documents, labelled or not.  A document is the average of its words'
vectors, scored by a network with one hidden layer whose probabilities are
calibrated by a temperature on texts kept out of the training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import broadcast_small, saved

#: A run of letters and digits, or a run of other characters.
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Words share this many rows by their checksum; the first row stands for a word that repeats the one before it.
ROWS, SIZE, SIGNS = 1 << 15, 48, 4
#: Words seen less often in all documents have no vector; as many words are added to each text, so short ones stay near the middle.
RARE, PRIOR = 20, 8
POOLED_AT_ONCE = 100_000
#: Tables of word sums are added up in blocks of so many rows, each block by one task.
BLOCK = 256
#: Tasks that read the training sample.
TRAINING_TASKS = 8
SEED = 7


class WordRows(dict):
    """The row of each word, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        row = 1 + zlib.crc32(word.encode("utf-8", "replace")) % (ROWS - 1)
        if len(word) < 100:
            if len(self) >= 300_000:
                self.clear()
            self[word] = row
        return row


WORD_ROWS = WordRows()


def text_rows(text: str | None) -> np.ndarray:
    """The rows of a text's words in order."""
    found = TOKEN.findall(text or "")
    rows = np.fromiter(map(WORD_ROWS.__getitem__, found), np.int32, len(found))
    again = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    rows[again] = 0
    return rows


@lru_cache(maxsize=1)
def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of each row's sparse random vector."""
    random = np.random.default_rng(SEED)
    return random.integers(0, SIZE, (ROWS, SIGNS)), random.choice([-1.0, 1.0], (ROWS, SIGNS))


def neighbour_sums(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the sum of its neighbours' random vectors over ``texts``, and how often it occurs."""
    places, signs = _index_vectors()
    sums, seen = np.zeros(ROWS * SIZE), np.zeros(ROWS)
    for rows in texts:
        for k in range(0, len(rows), POOLED_AT_ONCE):
            part = rows[k : k + POOLED_AT_ONCE + 1].astype(np.int64)
            np.add.at(seen, part[:POOLED_AT_ONCE], 1.0)
            for word, near in ((part[1:], part[:-1]), (part[:-1], part[1:])):
                at = word[:, None] * SIZE + places[near]
                np.add.at(sums, at.ravel(), signs[near].ravel())
    return sums.reshape(ROWS, SIZE), seen


def word_vectors(sums: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Unit vectors of the words seen often enough; zero for the others."""
    places, signs = _index_vectors()
    vectors = sums / np.maximum(seen, 1)[:, None]
    np.add.at(vectors, (np.arange(ROWS)[:, None], places), signs)
    vectors *= (seen >= RARE)[:, None] / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def pooled(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    total = np.zeros(SIZE)
    for k in range(0, len(rows), POOLED_AT_ONCE):
        total += vectors[rows[k : k + POOLED_AT_ONCE]].sum(0, dtype=np.float64)
    return total / (len(rows) + PRIOR)


@dataclass
class Network:
    """Two layers of weights over scaled inputs, and the temperature that its scores are divided by."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 600) -> Network:
        """Fit to labels 0 and 1; every fifth row sets the temperature instead."""
        random = np.random.default_rng(SEED)
        aside = np.arange(len(x)) % 5 == 4
        fit_x, fit_y = x[~aside], y[~aside]
        net = cls(fit_x.mean(0), fit_x.std(0) + 1e-3, [
            random.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), np.zeros(hidden), np.zeros(1),
        ])
        inputs = (fit_x - net.centre) / net.scale
        means, squares = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers]
        for step in range(1, steps + 1):
            w1, b1, w2, b2 = net.layers
            inner = np.tanh(inputs @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -500, 500))) - fit_y) / len(fit_y)
            back = np.outer(error, w2) * (1 - inner**2)
            slopes = [inputs.T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, np.array([error.sum()])]
            for k, slope in enumerate(slopes):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                net.layers[k] = net.layers[k] - 0.02 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
        if aside.any():
            logits = net.logits(x[aside])
            choices = np.geomspace(0.25, 8, 41)
            loss = [np.logaddexp(0, np.where(y[aside] > 0, -logits, logits) / t).mean() for t in choices]
            net.temperature = float(choices[int(np.argmin(loss))])
        return net


@dataclass
class QualityModel:
    """Word vectors and the network on top; without a network every text scores 0.5."""

    vectors: np.ndarray
    network: Network | None

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        features = np.array([pooled(text_rows(x), self.vectors) for x in texts]).reshape(-1, SIZE)
        return self.network.scores(features) if self.network else np.full(len(features), 0.5)


def corpus_sums(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """``neighbour_sums`` over every text of ``docs``.

    Each task makes one table of fixed size.  The tables are cut into blocks
    and added up block by block in the cluster, so the driver gets a single
    table however many tasks there were.  All numbers are whole, so the
    result doesn't depend on the order of the sums.
    """

    def tables(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, seen = neighbour_sums(text_rows(x) for batch in batches for x in batch["x"])
        if seen.any():
            table = np.column_stack([sums, seen])
            yield pd.DataFrame({"block": range(0, ROWS, BLOCK), "part": [table[k : k + BLOCK].tobytes() for k in range(0, ROWS, BLOCK)]})

    def added(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"], batch["part"], strict=True):
                totals[block] = totals.get(block, 0) + np.frombuffer(part)
        yield pd.DataFrame({"block": list(totals), "part": [x.tobytes() for x in totals.values()]})

    schema = "block int, part binary"
    parts = docs.select(F.col(f"`{text}`").alias("x")).mapInPandas(tables, schema).repartition("block").mapInPandas(added, schema)
    table = np.zeros((ROWS, SIZE + 1))
    for block, part in parts.toLocalIterator():
        table[block : block + BLOCK] = np.frombuffer(part).reshape(-1, SIZE + 1)
    return table[:, :SIZE], table[:, SIZE]


def train_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 10_000, key: str = "doc_id", text: str = "text", label: str = "quality",
) -> QualityModel:
    """Learn word vectors from all of ``docs``, and the network from at most ``sample`` labelled ones, chosen by a hash of their key.

    ``labels`` has the key and a label of 0 or 1; rows with a null are left
    out.  The bound keeps the fitting of the network on one machine; word
    vectors and scoring cover all rows.
    """
    chosen = saved(
        labels.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").cast("int").alias("y")).where("id is not null and y in (0, 1)")
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    )
    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("x"))
    rows = saved(texts.join(broadcast_small(chosen, sample), "id").repartition(TRAINING_TASKS))

    vectors = word_vectors(*corpus_sums(docs, text))
    handed = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "y": batch["y"], "f": [pooled(text_rows(x), handed.value) for x in batch["x"]]})

    known = rows.mapInPandas(features, "id long, y int, f array<double>").toPandas().sort_values("id", ignore_index=True)
    if not len(known):
        return QualityModel(vectors, None)
    order = np.random.default_rng(SEED).permutation(len(known))
    return QualityModel(vectors, Network.train(np.stack(known["f"])[order], known["y"].to_numpy(float)[order]))


def quality_scores(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The probability that each whole text is a good one; null and empty texts have a score too."""
    handed = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(handed.value.scores(texts))

    return scored(docs[f"`{text}`"])
