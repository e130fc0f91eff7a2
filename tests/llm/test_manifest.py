"""The manifest's roots and proofs against a tree built step by step."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from crmlake.llm.manifest import fold, merkle_manifest, row_digest, sibling_digest


def plain_digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(*fields):
    return plain_digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def plain_tree(leaves):
    """The root over ``leaves`` and the siblings of each, level by level."""
    siblings, nodes, of = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for k, node in enumerate(of):
            run = nodes[node // 8 * 8 : node // 8 * 8 + 8]
            siblings[k].append(("".join(run[: node % 8]), "".join(run[node % 8 + 1 :])))
        nodes = [plain_digest("".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        of = [node // 8 for node in of]
    return nodes[0], siblings


def plain_manifest(rows):
    """(root, {row: (place, siblings, subroot)}) of (id, lang, text) rows by the manifest's rules."""
    groups = {}
    for row in set(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    found, tops = {}, []
    for name in names:
        ids = [r[0] for r in groups[name]]
        late = {r: r[0] is None or ids.count(r[0]) > 1 for r in groups[name]}
        ordered = sorted(groups[name], key=lambda r: (late[r], plain_leaf(*r) if late[r] else "", 0 if late[r] else r[0]))
        top, siblings = plain_tree([plain_leaf(*r) for r in ordered])
        tops.append(top)
        found |= {r: (k, siblings[k], top) for k, r in enumerate(ordered)}
    root, siblings = plain_tree(tops)
    upper = dict(zip(names, siblings, strict=True))
    return root, {r: (k, below + upper[r[1]], top) for r, (k, below, top) in found.items()}


def manifest_of(spark, rows):
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, lang string, text string, place int")
    return merkle_manifest(docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))))


def check(spark, rows):
    root, want = plain_manifest(rows)
    found = manifest_of(spark, rows).withColumns({
        "folded": fold(F.col("leaf"), F.col("proof")), "siblings": sibling_digest(F.col("proof")),
    }).collect()
    assert len(found) == len(want)
    for r in found:
        place, siblings, subroot = want[r.doc_id, r.lang, r.text]
        assert (r.place, r.subroot, r.root, r.folded) == (place, subroot, root, root)
        assert [tuple(x) for x in r.proof] == siblings
        assert r.siblings == plain_digest("".join(x for level in siblings for x in level))


def test_groups_of_all_sizes(spark):
    draw = random.Random(1)
    rows = []
    for lang, size in {None: 1, "": 8, "de": 9, "en": 4700, "z": 64, "é": 65, "a": 513, "b": 1, "c": 2, "d": 3}.items():
        rows += [(number, lang, draw.choice(["x", "ü", None, ""])) for number in draw.sample(range(-9_000, 9_000), size)]
    check(spark, rows)


def test_keys_far_apart_missing_and_repeated(spark):
    draw = random.Random(2)
    rows = [(draw.choice((-1, 1)) * draw.randrange(1 << draw.randrange(1, 63)), "en", "far") for _ in range(700)]
    rows += [(None, "en", f"no key {k}") for k in range(20)] + [(7, "en", f"one key {k}") for k in range(20)]
    rows += [(63, None, "a"), (64, None, "b"), (2**63 - 1, None, "c"), (-(2**63), None, "d")] + rows[:30] * 3
    check(spark, rows)


def test_one_row_and_none(spark):
    check(spark, [(1, "en", "alone")])
    assert manifest_of(spark, [(1, "en", "alone")]).limit(0).collect() == []
    assert merkle_manifest(spark.createDataFrame([], "doc_id long, lang string, leaf string")).collect() == []


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = [(k, "en", f"text {k}") for k in range(20)]
    forged = F.when(F.col("doc_id") == 3, F.lit("0" * 64)).otherwise(F.col("leaf"))
    found = manifest_of(spark, rows).select("doc_id", (fold(forged, F.col("proof")) == F.col("root")).alias("fits")).collect()
    assert {r.doc_id for r in found if not r.fits} == {3}


@pytest.mark.parametrize("fields", [("a", None, "", 12), ("é", "1:x", "-", None)])
def test_row_digest(spark, fields):
    columns = [F.lit(x).cast("string") if x is None else F.lit(x) for x in fields]
    assert spark.range(1).select(row_digest(*columns)).first()[0] == plain_leaf(*fields)
