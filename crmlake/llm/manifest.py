"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves in order of their keys, one tree for each group of rows (a
language, say) and a last tree over the groups.  A row's place isn't found by
sorting.  The keys of a group are marked in a bitmap, of which only words
with a mark are stored, and a directory counts the marks before every word;
the marks before a key are then its place.  Places say which nodes meet in an
array of slots, and each such array is reduced by several levels at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmlake.llm.common import broadcast_small, saved

#: Nodes below one parent, and levels of parents made from one array of slots.
FANOUT, LEVELS = 8, 3
#: The directory has three floors; each entry of a floor covers so many of the one below, as a power of two.
FLOORS = (20, 20)

_GROUP = "group_"


def digest(parts: Column) -> Column:
    """Lowercase hex SHA-256 of an array of texts, joined."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each as its size in bytes, a colon and its text; ``-`` for null."""
    written = []
    for field in fields:
        text = field.cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def sibling_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, level by level."""
    return digest(F.transform(proof, lambda level: F.concat(level["before"], level["after"])))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def _word(number: Column) -> Column:
    return F.shiftright(number, 6)


def _bit(number: Column) -> Column:
    return number.bitwiseAND(F.lit(63)).cast("int")


def _places(numbered: DataFrame) -> DataFrame:
    """``numbered`` with ``place``: how many rows of the group have a smaller (part, number)."""
    marked = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("number")))
    keys = [_GROUP, "part", "word"]
    words = saved(numbered.groupBy(_GROUP, "part", _word(F.col("number")).alias("word")).agg(F.bit_or(marked).alias("marks")))
    floors = [words.select(*keys, F.bit_count("marks").cast("long").alias("n"))]
    for covered in FLOORS:
        floors.append(floors[-1].groupBy(_GROUP, "part", F.shiftright("word", covered).alias("word")).agg(F.sum("n").alias("n")))

    def before(*within: str) -> Column:
        window = Window.partitionBy(_GROUP, *within).orderBy("part", "word").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(window), F.lit(0))

    directory = floors.pop().select(*keys, before().alias("first"))
    for covered in reversed(FLOORS):
        floor = floors.pop().withColumn("upper", F.shiftright("word", covered))
        inside = floor.select(*keys, "upper", before("part", "upper").alias("inside"))
        directory = inside.join(directory.withColumnRenamed("word", "upper"), [_GROUP, "part", "upper"]).select(
            *keys, (F.col("first") + F.col("inside")).alias("first")
        )
    index = saved(words.join(directory, keys))
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), _bit(F.col("number"))))
    found = numbered.withColumn("word", _word(F.col("number"))).join(broadcast_small(index, index.count()), keys)
    place = F.col("first") + F.bit_count(F.col("marks").bitwiseAND(lower))
    return found.withColumn("place", place).drop("word", "marks", "first", "part", "number")


def _parents(nodes: Column) -> Column:
    """Digests of each ``FANOUT`` neighbours in an array of digests."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: digest(F.slice(nodes, k * FANOUT + 1, F.lit(FANOUT))))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The slot arrays of every round, and the single digest left of each group.

    ``nodes`` has a group, a place, a digest and an ``item`` to carry along.
    """
    rounds, size = [], FANOUT**LEVELS
    while True:
        slot = F.struct((F.col("place") % size).alias("slot"), "digest", "item")
        slots = saved(nodes.groupBy(_GROUP, F.floor(F.col("place") / size).alias("block")).agg(F.sort_array(F.collect_list(slot)).alias("slots")))
        blocks = slots.groupBy(_GROUP).agg(F.max("block").alias("last"))
        full = slots.join(broadcast_small(blocks, blocks.count()), _GROUP).withColumn("level0", F.col("slots.digest"))
        for k in range(LEVELS):  # a group's only array is reduced until one node is left
            more = (F.col("last") > 0) | (F.size(f"level{k}") > 1)
            full = full.withColumn(f"level{k + 1}", F.when(more, _parents(F.col(f"level{k}"))))
        full = saved(full)
        rounds.append(full)
        top = F.coalesce(*[F.get(f"level{k}", F.lit(0)) for k in range(LEVELS, -1, -1)])
        nodes = full.select(_GROUP, F.col("block").alias("place"), top.alias("digest"), F.lit(None).cast("string").alias("item"))
        if full.where("last > 0").isEmpty():
            return rounds, nodes.select(_GROUP, "digest")


def _descend(rounds: list[DataFrame], heads: DataFrame) -> DataFrame:
    """Every node of the first round with its proof, which ends in that of its group in ``heads``."""

    def step(k: int, slot: Column) -> Column:
        node = F.floor(slot / FANOUT**k).cast("int")
        nth, nodes = node % FANOUT, F.col(f"level{k}")
        return F.when(F.col(f"level{k + 1}").isNotNull(), F.struct(
            F.array_join(F.slice(nodes, node - nth + 1, nth), "").alias("before"),
            F.array_join(F.slice(nodes, node + 2, FANOUT - 1 - nth), "").alias("after"),
        ))

    above = heads.select(_GROUP, F.lit(0).cast("long").alias("block"), "proof")
    for arrays in reversed(rounds):
        own = F.transform("slots", lambda x: F.struct(
            x["item"].alias("item"), x["digest"].alias("digest"), x["slot"].alias("slot"),
            F.concat(F.array_compact(F.array(*[step(k, x["slot"]) for k in range(LEVELS)])), F.col("proof")).alias("proof"),
        ))
        opened = arrays.join(above, [_GROUP, "block"]).select(_GROUP, "block", F.inline(own))
        opened = opened.withColumn("place", F.col("block") * FANOUT**LEVELS + F.col("slot"))
        above = opened.select(_GROUP, F.col("place").alias("block"), "proof")
    return opened


def merkle_manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang", leaf: str = "leaf") -> DataFrame:
    """``rows`` with their ``place`` in the group, ``proof``, ``subroot`` (the group's digest) and ``root``.

    ``leaf`` holds each row's digest (see :func:`row_digest`) and ``key`` a
    whole number; other columns are carried along and should be narrow, and
    equal where the digests are.  ``proof`` lists, level by level from the
    leaf to the root, the joined digests before and after the row's own.

    Exact copies of a row are one leaf and one row of the result.  Rows
    without a key, and different rows of a group that share one, come after
    the others in order of the first 60 bits of their digests.  A null group
    is a group, and the first.  There should be few groups: their digests are
    put in order by one task.  No rows give no rows.  Columns of ``rows``
    named like the new ones are replaced.
    """
    new = {"place", "proof", "subroot", "root"}
    item = F.struct(*[F.col(f"`{name}`") for name in rows.columns if name not in new])
    code = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = saved(rows.select(code.alias(_GROUP), F.col(f"`{key}`").cast("long").alias("number"), F.col(f"`{leaf}`").alias("digest"), item.alias("item")).distinct())
    repeated = saved(leaves.where("number is not null").groupBy(_GROUP, "number").count().where("count > 1").select(_GROUP, "number", F.lit(1).alias("part")))
    by_digest = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    late = F.col("part").isNotNull() | F.col("number").isNull()
    numbered = leaves.join(broadcast_small(repeated, repeated.count()), [_GROUP, "number"], "left").select(
        _GROUP, late.cast("int").alias("part"), F.when(late, by_digest).otherwise(F.col("number")).alias("number"), "digest", "item"
    )
    rounds, subroots = _climb(_places(numbered))
    subroots = saved(subroots)
    order = F.row_number().over(Window.orderBy(_GROUP)) - 1
    groups = subroots.select(F.lit("").alias(_GROUP), order.cast("long").alias("place"), "digest", F.col(_GROUP).alias("item"))
    group_rounds, roots = _climb(groups)
    no_proof = F.array().cast("array<struct<before: string, after: string>>")
    tops = _descend(group_rounds, roots.withColumn("proof", no_proof)).join(roots.select(_GROUP, F.col("digest").alias("root")), _GROUP)
    heads = saved(tops.select(F.col("item").alias(_GROUP), F.col("digest").alias("subroot"), "proof", "root"))
    proven = _descend(rounds, heads).join(broadcast_small(heads.drop("proof"), heads.count()), _GROUP)
    return proven.select("item.*", "place", "proof", "subroot", "root")
