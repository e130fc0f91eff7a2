"""License notices in text, in Spark expressions only.

Two searches complement each other: exact phrases, with their places, and a
set-similarity join that finds every sentence containing most of a notice's
words, whatever their order and the words between them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import let, lower_ascii, saved

#: Everything but lower-case ASCII letters, digits and characters beyond ASCII separates words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Sentences end at a blank line or at a mark followed by white space; a single line feed may be a wrapped line.
SENTENCE_END = r"\n\s*\n|(?<=[.!?;])\s+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wordings of license notices, with the label of each and the words that tell it from the others.
NOTICES = (
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0", "general public 3"),
    ("this work is licensed under the gnu general public license version 2", "gpl-2.0", "general public 2"),
    ("licensed under the apache license version 2 0", "apache-2.0", "apache 2"),
    ("released under the mit license", "mit", "mit license"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", "permission granted software"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", "redistribution binary"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0", "cc nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0", "cc sa"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by-4.0", "creative commons attribution"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl-2.0", "mozilla"),
    ("free and unencumbered software released into the public domain", "public-domain", "public domain"),
    ("all rights reserved", "all-rights-reserved", "all rights reserved"),
)
#: A notice's words stand within a stretch so many times as long as it.
REACH = 2
#: Long sentences, and texts without any, are compared in windows of so many words that begin so many words apart.
WINDOW, STEP = 72, 36


def license_words(text: Column) -> Column:
    """The words of a text for the license search; none for null."""
    spaced = F.btrim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN, " "))
    return F.when(spaced != "", F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def _places(found: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after another in ``found``."""
    first, *rest = phrase.split()
    starts = F.filter(F.transform(found, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())

    def follow(i: Column) -> Column:
        return F.forall(F.array(*[F.coalesce(F.get(found, i + k) == w, F.lit(False)) for k, w in enumerate(rest, 1)]), lambda x: x)

    return F.filter(starts, follow) if rest else starts


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str, str]] = NOTICES, containment: float = 0.8,
) -> DataFrame:
    """(key, n_words, places, base_labels, labels, score) of every document.

    ``places`` has the word numbers where a phrase begins, one entry for each
    phrase and place, and ``base_labels`` the labels of the phrases found.
    ``labels`` adds those of every notice of which a sentence has, close
    together, at least ``containment`` of the distinct words and all that
    tell it from others.  ``score`` is the greatest containment reached, 1
    where a phrase was found and 0 where nothing was.  A notice may have up to
    half of ``STEP`` words.
    Null and empty texts have no words and no labels.  Rows that share a key
    share the notices found in any of them.
    """
    known = F.array(*[F.lit(w) for w in sorted({w for notice, *_ in notices for w in notice.split()})])
    telling = F.array(*[F.lit(w) for w in sorted({w for *_, own in notices for w in own.split()})])
    body = F.col(f"`{text}`")

    def found(w: Column) -> Column:
        each = [F.transform(_places(w, phrase), lambda i: i.cast("long")) for phrase in phrases]
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.sort_array(F.concat(*each)).alias("places"),
            F.sort_array(F.array_distinct(F.concat(*[F.when(F.size(x) > 0, F.array(F.lit(label))).otherwise(F.array().cast("array<string>")) for x, label in zip(each, phrases.values(), strict=True)]))).alias("base_labels"),
        )

    def windows(w: Column) -> Column:
        last = F.greatest(F.ceil((F.size(w) - WINDOW) / STEP), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(w, k * STEP + 1, WINDOW))

    parts = F.flatten(F.transform(F.split(F.coalesce(body, F.lit("")), SENTENCE_END), lambda x: let(license_words(x), windows)))
    sentences = F.transform(  # other words only take up room
        F.filter(parts, lambda x: F.arrays_overlap(x, telling)),
        lambda x: F.transform(x, lambda w: F.when(F.array_contains(known, w), w).otherwise("")),
    )
    scanned = saved(docs.select(F.col(f"`{key}`").alias("id"), let(license_words(body), found).alias("found"), sentences.alias("sentences")).select("id", "found.*", "sentences"))
    near = _join_notices(scanned.select("id", F.posexplode("sentences").alias("sentence", "words")), notices, containment)
    best = near.groupBy(F.col("id").alias("of")).agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    none = F.array().cast("array<string>")
    return scanned.join(best, F.col("id").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(key), "n_words", "places", "base_labels",
        F.array_sort(F.array_union("base_labels", F.coalesce("more", none))).alias("labels"),
        F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def _join_notices(blocks: DataFrame, notices: Sequence[tuple[str, str, str]], containment: float) -> DataFrame:
    """(id, sentence, label, containment) of every block of words that contains enough of a notice.

    Tokens are ordered by how many blocks of the whole corpus have them, the
    rarest first.  A block and a notice with enough common tokens must share
    one among the first few of either, so only those are joined; the lengths
    and the places of the shared token rule out most of the rest, and the
    full sets are compared last.  What is left must also have the words close
    together, and all of those that tell the notice from others.
    """
    spark = blocks.sparkSession
    blocks = blocks.withColumn("tokens", F.array_distinct(F.array_remove("words", "")))
    counts = {r["token"]: r["n"] for r in blocks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()}
    tokens = {w for notice, *_ in notices for w in notice.split()}
    rank = {w: k for k, w in enumerate(sorted(tokens, key=lambda w: (counts.get(w, 0), w)))}
    rows = []
    for number, (notice, label, telling) in enumerate(notices):
        own = sorted(rank[w] for w in set(notice.split()))
        needed = math.ceil(containment * len(own) - 1e-9)
        words = notice.split()
        rows += [(number, label, words, telling.split(), REACH * len(words), own, needed, r, place) for place, r in enumerate(own[: len(own) - needed + 1])]
    templates = spark.createDataFrame(rows, "notice int, label string, wording array<string>, telling array<string>, reach int, own array<int>, needed int, shared int, place int")
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair]) if rank else F.lit(None).cast("map<string,int>")
    ordered = blocks.select("id", "sentence", "words", F.array_sort(F.transform("tokens", lambda t: F.try_element_at(ranks, t))).alias("ranks"))
    first = ordered.select("*", F.posexplode("ranks").alias("at", "shared"))
    left = F.least(F.size("ranks") - F.col("at"), F.size("own") - F.col("place"))
    met = first.join(F.broadcast(templates), "shared").where((F.size("ranks") >= F.col("needed")) & (F.col("at") <= F.size("ranks") - F.col("needed")) & (left >= F.col("needed")))
    common = F.array_intersect("ranks", "own")
    whole = met.where((F.size(common) >= F.col("needed")) & (F.get(common, F.lit(0)) == F.col("shared")))  # a pair is kept at its first shared token

    def close(start: Column) -> Column:
        near = F.array_intersect(F.slice("words", start, F.col("reach")), F.col("wording"))
        return F.when(F.size(F.array_except("telling", near)) == 0, F.size(near)).otherwise(0)

    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("words")), close))
    return whole.withColumn("best", best).where(F.col("best") >= F.col("needed")).select("id", "sentence", "label", (F.col("best") / F.size("own")).alias("containment"))
