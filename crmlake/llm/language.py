"""The language of a text, by prediction by partial matching.

Each language has a tree of contexts: the bytes that followed each run of up
to four bytes in its sample texts, with their counts.  A text's byte is coded
in the longest context that the tree knows; a byte not seen there costs an
escape to the context one byte shorter, where the bytes already ruled out no
longer take part.  The counts are frozen once learned, so the cost of a byte
depends on it and the four bytes before it only, and is worked out once for
every distinct run of five.  The language that codes the text in the fewest
bits wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.common import broadcast_small, saved

#: Bytes of the longest context.
ORDER = 4
#: What stands before a text's first byte.
BEFORE = b"\n" * ORDER
#: Bytes that are looked at together.
AT_ONCE = 1 << 22
#: Prediction of texts without a letter, and of all texts when nothing was learned.
UNKNOWN = "und"


def runs_of(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """The runs of five bytes that end at each byte of ``texts``, as numbers.

    Yields them in arrays of about ``AT_ONCE``, each with the number of every
    text in it and where its runs begin and end.
    """
    parts, places, size = [], [], 0
    for number, text in enumerate(texts):
        data = BEFORE + (text or "").encode("utf-8", "replace")
        for begin in range(0, len(data) - ORDER, AT_ONCE):
            part = data[begin : begin + AT_ONCE + ORDER]
            parts.append(part)
            places.append((number, size, size + len(part) - ORDER))
            size += len(part)
            if size >= AT_ONCE:
                yield _numbers(b"".join(parts)), places
                parts, places, size = [], [], 0
    if parts:
        yield _numbers(b"".join(parts)), places


def _numbers(data: bytes) -> np.ndarray:
    read = np.frombuffer(data, np.uint8)
    runs = np.zeros(len(read) - ORDER, np.int64)
    for k in range(ORDER + 1):
        runs <<= 8
        runs |= read[k : k + len(runs)]
    return runs


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Level:
    """All contexts of one length: the bytes seen in each, and what an escape from it leaves one level down."""

    runs: np.ndarray  # context and next byte, sorted
    counts: np.ndarray
    contexts: np.ndarray  # sorted
    seen: np.ndarray  # bytes that followed each context
    kinds: np.ndarray  # different ones among them
    seen_below: np.ndarray  # the same for the shorter context, without the bytes known here
    kinds_below: np.ndarray


class ContextTree:
    """The contexts of one language, with the exact cost in bits of any byte after any four others."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray) -> None:
        self.levels: list[Level] = []
        for length in range(ORDER + 1):
            keys, which = np.unique(runs & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
            each = np.bincount(which, counts)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            seen, kinds = np.bincount(of, each), np.bincount(of).astype(float)
            seen_below, kinds_below = np.zeros(len(contexts)), np.zeros(len(contexts))
            if length:
                below = self.levels[-1]
                shorter, _ = _find(below.contexts, contexts & ((1 << 8 * (length - 1)) - 1))
                same, _ = _find(below.runs, keys & ((1 << 8 * length) - 1))
                seen_below = below.seen[shorter] - np.bincount(of, below.counts[same])
                kinds_below = below.kinds[shorter] - kinds
            self.levels.append(Level(keys, each, contexts, seen, kinds, seen_below, kinds_below))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Cost of the last byte of each run after the four before it."""
        cost = np.zeros(len(runs))
        left = np.arange(len(runs))  # runs whose byte is not coded yet
        seen, kinds = np.full(len(runs), np.nan), np.full(len(runs), np.nan)  # left over by an escape
        for length in range(ORDER, -1, -1):
            level = self.levels[length]
            run = runs[left] & ((1 << 8 * (length + 1)) - 1)
            node, known = _find(level.contexts, run >> 8)
            fresh = np.isnan(seen)
            total = np.where(fresh, level.seen[node], seen)
            others = np.where(fresh, level.kinds[node], kinds)
            at, coded = _find(level.runs, run)
            escaped = known & ~coded
            whole = np.log2(np.maximum(total + others, 1))
            cost[left[coded]] += whole[coded] - np.log2(level.counts[at[coded]])
            cost[left[escaped]] += whole[escaped] - np.log2(np.maximum(others[escaped], 1))
            seen = np.where(escaped, level.seen_below[node], seen)[~coded]
            kinds = np.where(escaped, level.kinds_below[node], kinds)[~coded]
            left = left[~coded]
        cost[left] += np.log2(256 - self.levels[0].kinds[0])
        return cost


@dataclass
class LanguageModel:
    """A context tree for every language, in order of the languages' names."""

    names: list[str]
    trees: list[ContextTree]

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits that each text takes in each language."""
        total = np.zeros((len(texts), len(self.names)))
        for runs, places in runs_of(texts):
            which, distinct = pd.factorize(runs, sort=True)  # in order, so neighbours look up the same part of a tree
            number, begin, end = np.array(places).T
            for k, tree in enumerate(self.trees):
                sums = np.concatenate([[0.0], np.cumsum(tree.bits(distinct)[which])])
                np.add.at(total[:, k], number, sums[end] - sums[begin])
        return total

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Each text's language, and how likely it is if all are equally common."""
        if not self.names:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        bits = self.code_lengths(texts)
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pd.DataFrame({"lang": np.array(self.names, object)[best], "score": score})


def _count_runs(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, texts in batch.groupby("lang")["text"]:
            for runs, places in runs_of(texts):
                inside = np.concatenate([runs[begin:end] for _, begin, end in places])
                found, counts = np.unique(inside, return_counts=True)
                yield pd.DataFrame({"lang": name, "run": found, "n": counts})


def learn_languages(
    docs: DataFrame, sample: int = 4_000, longest: int = 20_000, key: str = "doc_id", text: str = "text", lang: str = "lang",
) -> LanguageModel:
    """Context trees from at most ``sample`` whole texts of ``docs``, none longer than ``longest`` characters.

    Every language gets an equal share of the sample where it has as many
    texts; which ones is settled by a hash of their keys.  The two bounds
    limit the size of the model, which every task holds in memory.  Rows with
    a null language, text or key teach nothing, and of rows with one key in
    one language a single one does.
    """
    texts = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang"))
    fit = texts.where(F.col("id").isNotNull() & F.col("lang").isNotNull() & F.length("text").between(1, longest))
    turn = F.dense_rank().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    keys = fit.select("lang", "id", F.xxhash64("text").alias("print"), turn.alias("turn")).where(F.col("turn") <= sample)
    once = keys.groupBy("lang", "id", "turn").agg(F.min("print").alias("print"))
    chosen = saved(once.orderBy("turn", "lang").limit(sample).drop("turn"))
    rows = fit.withColumn("print", F.xxhash64("text")).join(broadcast_small(chosen, sample), ["lang", "id", "print"]).dropDuplicates(["lang", "id"])
    runs = rows.select("lang", "text").mapInPandas(_count_runs, "lang string, run long, n long")
    counts = runs.groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    trees = {name: ContextTree(part["run"].to_numpy(), part["n"].to_numpy(float)) for name, part in counts.groupby("lang")}
    return LanguageModel(sorted(trees), [trees[name] for name in sorted(trees)])


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from 0 to 1, for every whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Of
    languages that code a text equally well the first by name is taken.
    Columns of ``docs`` with these two names are replaced.
    """
    handed = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return handed.value.predict(list(texts))

    written = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    found = predicted(F.when(written, F.col(f"`{text}`")))
    return docs.withColumns({
        "lang_pred": F.when(written, found["lang"]).otherwise(UNKNOWN),
        "score": F.when(written, found["score"]).otherwise(0.0),
    })
