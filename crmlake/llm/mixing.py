"""Mixing sources to target weights, with an exact number of words from each.

Each source's documents are dealt into a fixed number of blocks.  Targets
become quotas of blocks, a source being read up to a few times over.  A tree
of multivariate hypergeometric draws splits the quotas among the output
shards, as a full shuffle of all blocks would, and each shard takes its part
of every source's permuted blocks.  Only documents' own rows are then moved,
to their shard, where they are put in random order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import WORD, broadcast_small

SEED = 11


def word_count(text: Column) -> Column:
    """Number of words of a text; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Targets that add up to all ``sizes``, by weight, none above ``most`` times its size.

    What a full source can't take goes to the others by their weights.
    """
    total, targets, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and total > 0:
        weight = sum(weights[k] for k in open_)
        full = {k for k in open_ if total * weights[k] / weight >= most * sizes[k]}
        if not full:
            for k in open_:
                targets[k] = total * weights[k] / weight
            break
        for k in full:
            targets[k] = most * sizes[k]
            total -= targets[k]
        open_ -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); shards get equal numbers, by chance of any mix."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(part, left, random), split_quotas(quotas - part, shards - left, random)])


def plan_blocks(blocks: pd.DataFrame, targets: dict, shards: int) -> pd.DataFrame:
    """(source, block, pass, shard, share) of every block that the mix takes.

    ``blocks`` has the words of each (source, block).  A source's blocks are
    taken in a new random order on each pass until its target is reached; of
    the last block only the missing ``share`` of every document is taken.
    """
    taken = []
    for number, (source, own) in enumerate(blocks.groupby("source", sort=True, dropna=False)):
        left, again, own = targets[source if isinstance(source, str) else None], 0, own.sort_values("block")
        while left > 0 and own["words"].sum() > 0:
            order = own.iloc[np.random.default_rng([SEED, number, again]).permutation(len(own))]
            order = order[order["words"] > 0]
            before = order["words"].cumsum() - order["words"]
            share = np.clip((left - before) / order["words"], 0, 1)
            taken.append(order.assign(share=share, again=again, number=number)[share > 0])
            left, again = left - float(order["words"].sum()), again + 1
    if not taken:
        return pd.DataFrame(columns=["source", "block", "again", "shard", "share"])
    plan = pd.concat(taken, ignore_index=True)
    quotas = plan.groupby("number").size().reindex(range(int(plan["number"].max()) + 1), fill_value=0).to_numpy()
    by_shard = split_quotas(quotas, shards, np.random.default_rng(SEED))
    for number in range(len(quotas)):
        plan.loc[plan["number"] == number, "shard"] = np.repeat(np.arange(shards), by_shard[:, number])
    return plan[["source", "block", "again", "shard", "share"]].astype({"shard": int})


def mix_sources(
    docs: DataFrame, weight: Callable[[int], float], most: float = 3, blocks: int = 1024, shards: int = 64,
    key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """``docs`` with the part that each document has in a mix of all their words.

    ``weight`` gives the weight of the n-th source by name, null last.  Added
    columns: ``size`` (words), ``source_size``, ``target`` (words wanted from
    the source) and ``takes``, one entry (``again``, ``shard``, ``words``) for
    each time that the mix reads the document, empty when it doesn't.  Columns
    of these names are replaced.  The plan has one row per source, block and
    pass, whatever the number of documents; reruns give the same mix.
    Documents without a word are never taken.
    """
    added = {"size", "source_size", "target", "takes"}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added])
    dealt = F.pmod(F.xxhash64(F.lit(SEED), F.col(f"`{key}`")), F.lit(blocks)).cast("int")
    sized = kept.select("*", word_count(F.col(f"`{text}`")).alias("size"), dealt.alias("block_"))
    found = sized.groupBy(F.col(f"`{source}`").alias("source"), F.col("block_").alias("block")).agg(F.sum("size").alias("words")).toPandas()
    found["source"] = found["source"].astype(object).where(found["source"].notna(), None)
    sizes = found.groupby("source", dropna=False)["words"].sum()
    names = sorted((x for x in sizes.index if isinstance(x, str))) + [None] * bool(sizes.index.isna().any())
    totals = [int(sizes[sizes.index.isna()].iloc[0]) if x is None else int(sizes[x]) for x in names]
    targets = dict(zip(names, share_targets(totals, [weight(k) for k in range(len(names))], most), strict=True))
    plan = plan_blocks(found, targets, shards)
    spark = docs.sparkSession
    facts = spark.createDataFrame([(n, t, float(targets[n])) for n, t in zip(names, totals, strict=True)], "name_ string, source_size long, target double")
    takes = spark.createDataFrame(
        [(None if not isinstance(s, str) else s, int(b), int(a), int(n), float(f)) for s, b, a, n, f in plan.itertuples(index=False)],
        "name_ string, block_ int, again int, shard int, share double",
    ).groupBy("name_", "block_").agg(F.sort_array(F.collect_list(F.struct("again", "shard", "share"))).alias("takes_"))
    own = F.col(f"`{source}`")
    joined = sized.join(broadcast_small(facts, len(names)), own.eqNullSafe(F.col("name_")), "left").drop("name_")
    takes = takes.withColumnRenamed("block_", "of_")
    joined = joined.join(broadcast_small(takes, len(plan)), own.eqNullSafe(F.col("name_")) & (F.col("block_") == F.col("of_")), "left")
    words = F.transform("takes_", lambda x: F.struct(x["again"].alias("again"), x["shard"].alias("shard"), F.round(x["share"] * F.col("size")).cast("long").alias("words")))
    taken = F.coalesce(F.filter(words, lambda x: x["words"] > 0), F.array().cast("array<struct<again:int,shard:int,words:bigint>>"))
    return joined.withColumn("takes", taken).drop("name_", "of_", "block_", "takes_")


def mixed_documents(mix: DataFrame, columns: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of a mix, each as often as it is read, gathered by shard and in random order there.

    A document of which only some words are taken is cut behind them.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else first_words(x, int(n)) for x, n in zip(texts, sizes, strict=True)], dtype=object)

    rows = mix.select(*[F.col(f"`{c}`") for c in columns], F.col("size").alias("size_"), F.explode("takes").alias("take_"))
    partly, whole = F.col("take_.words") < F.col("size_"), F.col(f"`{text}`")
    shorter = rows.withColumn("cut_", cut(F.when(partly, whole), F.col("take_.words")))
    ordered = shorter.withColumn("order_", F.xxhash64(F.lit(SEED), F.col(f"`{key}`"), "take_.again"))
    shards = ordered.repartition(F.col("take_.shard")).sortWithinPartitions("take_.shard", "order_", f"`{key}`")
    return shards.withColumn(text, F.when(partly, F.col("cut_")).otherwise(whole)).select(*[F.col(f"`{c}`") for c in columns])


def first_words(text: str, count: int) -> str:
    """``text`` up to the end of its ``count``-th word."""
    at = 0
    for word in islice(re.finditer(WORD, text), count):
        at = word.end()
    return text[:at]
