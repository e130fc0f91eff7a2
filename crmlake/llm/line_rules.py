"""Rule-based cleaning of text, line by line, in Spark expressions only.

Lines that look like navigation, boilerplate or noise are taken out first;
a document is then rejected when too much of it went with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import BLANK_RUN, WORD, let, words

#: Characters that prose hardly uses.
SYMBOLS = "#*$%&|<>"
#: Signs between the entries of a menu.
SEPARATORS = r"\s[|»›•·>]+(?=\s)"
#: Phrases of page furniture, in lower case; a short line with one of them is removed.
BOILERPLATE = (
    "all rights reserved", "privacy policy", "terms of service", "terms of use", "cookie policy", "accept cookies",
    "we use cookies", "enable javascript", "javascript is disabled", "subscribe to our newsletter", "sign up for our newsletter",
    "click here", "read more", "share this", "skip to content", "back to top", "log in", "add to cart",
)
#: A line with boilerplate in it is removed up to this many words; longer ones are prose that mentions it.
SHORT = 12


def count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def bad_line(line: Column) -> Column:
    """True for a line with words that is noise, navigation or boilerplate."""

    def judged(n: Column) -> Column:
        noise = count(line, f"[{SYMBOLS}!]") * 5 > n * 2
        menu = count(line, SEPARATORS) * 5 >= n
        unpunctuated = (n >= 60) & ~line.rlike(r"[.,;:!?…。、،؛؟।'’\"-]")
        furniture = (n <= SHORT) & F.lower(line).rlike("|".join(BOILERPLATE))
        return (n > 0) & (noise | (menu & (n > 3)) | unpunctuated | furniture)

    return let(count(line, WORD), judged)


def repeated_words(found: Column) -> Column:
    """How many of the words ``found`` lie in a run of three words that occurs twice or more."""

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return let(F.sort_array(hashed), repeated)

    def repeated(s: Column) -> Column:
        # Equal runs are neighbours in the sorted array.
        same = F.filter(s, lambda x, k: (k > 0) & (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
        return covered(F.sort_array(F.transform(same, lambda x: x["i"])))

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")), lambda a: a["n"])

    return let(found, lambda w: F.when(F.size(w) < 4, 0).otherwise(runs(w))).cast("long")


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """``docs`` with the result of the line rules and counts for further rules.

    Added columns: ``cleaned`` (the text without its bad lines), ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that repeat an earlier one), ``n_repeat_words`` (words
    in three-word runs that the text repeats), ``lost_words`` and
    ``lines_pass``, false when more than ``max_lost`` of the words were in bad
    lines.  A null or blank text has no words, loses nothing and passes.
    Columns of ``docs`` with these names are replaced.
    """
    added = {"cleaned", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words", "lines_pass"}
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added], F.coalesce(f"`{text}`", F.lit("")).alias("whole_"))
    whole = F.col("whole_")
    lines = F.split(whole, "\n")
    good = F.array_join(F.filter(lines, lambda x: ~bad_line(x)), "\n")
    full = F.filter(lines, lambda x: x.rlike(WORD))
    counted = kept.select(
        "*",
        good.alias("cleaned"),
        let(words(whole), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("words_"),
        F.length(F.regexp_replace(whole, BLANK_RUN, "")).cast("long").alias("word_chars"),
        count(whole, f"[{SYMBOLS}]").cast("long").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "words_.n_words", "words_.n_repeat_words").drop("words_", "whole_")
    lost = F.col("n_words") - count(F.col("cleaned"), WORD)
    return counted.withColumn("lost_words", lost).withColumn("lines_pass", F.col("lost_words") <= max_lost * F.col("n_words"))
