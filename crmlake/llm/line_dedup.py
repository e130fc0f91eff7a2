"""Removing lines that other documents already have, in Spark expressions only.

Exact copies are found by their digests, near copies by an edit-distance join,
which compares only lines that share a key.  A line's numbers are part of every
key, so lines that differ in a number are never near copies.

Lines that differ in a few characters: a line is cut into one segment more
than the edits allowed, so a line within that distance has at least one
segment unchanged, at a place that the two lengths narrow down.

Lines with changed, dropped or added words: how many may differ grows with the
line (``word_edits``).  With one such word, the first or the last half of the
line is unchanged.  With more, some run of ``RUN`` words is, and from every run
of that length both lines take the same key: the least hash of its shorter runs.

Most lines that share a key are not near: they only quote the same passage.  A
few bits for each line, which near lines have almost in common, tell most of them
apart before any text is sent.  The joins ask only whether some near line exists
and never list pairs, so a large group of near copies costs no more rows than it
has lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmlake.llm.common import BLANK_RUN, BLANKS, WORD, broadcast_small, let, saved
from crmlake.session import shared_dir
from crmlake.sources.staging import staged

#: Two hashes stand for a line's text, so equal lines are joined once.
DIGEST = ("h0", "h1")
#: Where a line stands: the document's id and a hash of its text, as rows may share an id, and the line's number.
PLACE = ("id", "body", "number")
#: Shorter lines may not differ in a whole word.
ONE_WORD = 10
#: Words in a row that stay unchanged in lines that differ in several words, and the size of the runs hashed within them.
RUN, HASHED = 8, 3
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters; each counts as a word, as no blanks part the words.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\x{20000}-\x{3FFFF}])"
#: Columns of 64 bits that sum up a line's words.
MARKS = ("m0", "m1")
#: So many shared keys, one number each, are sent to every executor rather than shuffling all keys again.
SENT_KEYS = 3_000_000
#: So many texts of lines are sent to every executor at most.
SENT_TEXTS = 20_000


def _segment(length: Column, number: int, parts: int) -> tuple[Column, Column]:
    """Start (from 1) and size of segment ``number`` of ``parts`` in a line of ``length``; the last ones are longer by one."""
    size, longer = F.floor(length / parts), F.pmod(length, F.lit(parts))
    extra = F.greatest(F.lit(0), F.lit(number - parts) + longer)
    return (number * size + extra + 1).cast("int"), (size + (F.lit(number) >= parts - longer).cast("int")).cast("int")


def segment_keys(line: Column, length: Column, edits: int, numbers: Column) -> tuple[Column, Column]:
    """Keys of a line's own segments, and of the other substrings of it that could be a segment of another line.

    A line looks for lines of its own length and of up to ``edits``
    characters less.  The windows of places follow from the edits that can
    stand before and after a shared segment.
    """
    parts = edits + 1
    own, seek = [], []
    for number in range(parts):
        for shorter in range(parts):
            start, size = _segment(length - shorter, number, parts)
            low, high = max(-number, shorter - (edits - number)), min(number, shorter + (edits - number))
            for move in range(low, high + 1):
                key = F.xxhash64(numbers, length - shorter, F.lit(number), F.substring(line, start + move, size))
                (own if shorter == move == 0 else seek).append(key)
    return F.array(*own), F.array_distinct(F.array(*seek))


def word_edits(words: Column) -> Column:
    """How many words may differ when the longer line has ``words``: one from 10, two from 24, then one more for every 8."""
    return F.when(words < ONE_WORD, 0).otherwise(F.greatest(F.lit(1), F.floor(words / RUN) - 1)).cast("int")


def word_hashes(line: Column) -> Column:
    """A hash of each word of a line, in order."""
    apart = F.when(F.octet_length(line) > F.length(line), F.regexp_replace(line, UNSPACED, " $1 ")).otherwise(line)
    return F.transform(F.split(F.btrim(apart, F.lit(BLANKS)), BLANK_RUN), lambda word: F.xxhash64(word))


def word_keys(h: Column, numbers: Column) -> Column:
    """Keys of which two lines within ``word_edits`` share at least one, from a line's word hashes."""
    n = F.size(h)
    halves = [F.floor((n + more) / 2).cast("int") for more in (0, 1)]  # of the line, and of one with a word more
    ends = F.array(*[F.xxhash64(numbers, F.lit(side), F.slice(h, start, half)) for half in halves for side, start in enumerate((F.lit(1), n - half + 1))])
    hashed = F.transform(h, lambda x, i: F.xxhash64(numbers, x, *[F.get(h, i + k) for k in range(1, HASHED)]))
    runs = let(hashed, lambda q: F.transform(F.slice(q, 1, n - RUN + 1), lambda x, i: F.least(x, *[F.get(q, i + k) for k in range(1, RUN - HASHED + 1)])))
    none = F.array().cast("array<bigint>")
    few, many = n.between(ONE_WORD - 1, 3 * RUN - 1), n >= 3 * RUN - 2
    return F.array_distinct(F.concat(F.when(few, ends).otherwise(none), F.when(many, runs).otherwise(none)))


def line_keys(line: Column, edits: int, near_chars: int) -> Column:
    """A line's keys: ``own`` and ``seek`` for changed characters, ``worded`` for changed words; null for lines under ``near_chars``.

    ``words`` is the number of its words, the columns ``MARKS`` are their ``word_marks``.

    A changed character changes two words at most, so lines long enough for
    that many changed words need no keys of characters.
    """

    def keys(h: Column, numbers: Column) -> Column:
        own, seek = segment_keys(line, F.length(line), edits, numbers)
        short = F.size(h) < RUN * (2 * edits + 1)
        return F.struct(F.when(short, own).alias("own"), F.when(short, seek).alias("seek"), word_keys(h, numbers).alias("worded"), F.size(h).alias("words"), *[word_marks(h, part).alias(m) for part, m in enumerate(MARKS)])

    numbers = F.xxhash64(F.regexp_replace(line, r"\P{Nd}+", " "))
    return F.when(F.length(line) >= near_chars, let(numbers, lambda v: let(word_hashes(line), lambda h: keys(h, v))))


def word_string(hashes: Column) -> Column:
    """A line's word hashes as one character each, so that an edit distance counts words; two words share one in a million characters."""
    codes = F.transform(hashes, lambda h: F.lpad(F.hex(F.pmod(h, F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def word_marks(hashes: Column, part: int) -> Column:
    """64 bits, each telling whether an odd number of words falls on it, by other bits of their hashes for each ``part``.

    A changed word changes two of them at most.
    """

    def mark(marks: Column, h: Column) -> Column:
        bit = F.shiftright(h, 6 * part).bitwiseAND(63).cast("int")
        return marks.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    return F.aggregate(hashes, F.lit(0).cast("long"), mark)


def repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = 1, min_words: int = 1, near_chars: int = 10,
) -> DataFrame:
    """(id, body, lines): for each document the numbers, from 0, of the lines that an earlier line repeats or nearly repeats.

    ``body`` is ``xxhash64`` of the text and tells rows with one id apart;
    rows equal in both count as one document.  Lines are compared without
    white space around them, earlier meaning a smaller (id, body, number).  A
    line nearly repeats another one within ``edits`` characters or
    ``word_edits`` words of it, if both have at least ``near_chars``
    characters and the same numbers.  It is listed only if that other line
    itself repeats none, so a line near to each listed one stays.  Blank lines
    and those of fewer than ``min_words`` words are left alone.
    """
    body = F.col(f"`{text}`")
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.xxhash64(body).alias("body"), F.posexplode(F.split(body, "\n")).alias("number", "raw"))
    long_enough = f"^{BLANK_RUN[:-1]}*(?:{WORD}{BLANK_RUN}){{{min_words - 1}}}[^\\x20\\x09-\\x0D]"
    lines = rows.where(F.col("id").isNotNull() & F.col("raw").rlike(long_enough)).select(*PLACE, F.btrim("raw", F.lit(BLANKS)).alias("line"))
    lines = lines.select(*[F.xxhash64(F.lit(k), "line").alias(name) for k, name in enumerate(DIGEST)], F.struct(*PLACE).alias("place"), "line")
    with staged(lines.select(*DIGEST, "place", line_keys(F.col("line"), edits, near_chars).alias("keys")), shared_dir(docs.sparkSession)) as keyed:
        linked = _linked(keyed.select("h0", "keys"))
        places = saved(keyed.select(*DIGEST, "place"))
    first = saved(places.groupBy(*DIGEST).agg(F.min("place").alias("first"), F.count("*").alias("n")))
    near = _near_earlier(lines, linked, first.select(*DIGEST, F.col("first").alias("place")), edits)

    copied = first.where("n > 1").select(*DIGEST, "first")
    copies = places.select(*DIGEST, "place").join(copied, list(DIGEST)).where("place > first").select("place.*")
    close = places.select(*DIGEST, "place").join(broadcast_small(near, near.count()), list(DIGEST), "left_semi").select("place.*")
    return copies.union(close).groupBy("id", "body").agg(F.collect_set("number").alias("lines"))


def _linked(keyed: DataFrame) -> DataFrame:
    """The keys that different lines share, once for each line (``h0``) that has them, with its ``words`` and ``MARKS``.

    Most keys belong to one line only, so they are shuffled without what else is known of the line.
    """
    kinds = F.explode(F.array(*[
        F.struct(F.col(f"keys.{name}").alias("keys"), F.lit(own).alias("own"), F.lit(name == "worded").alias("worded"))
        for name, own in (("own", True), ("seek", False), ("worded", True))
    ]))
    keys = keyed.select("h0", kinds.alias("kind")).select("h0", F.explode("kind.keys").alias("key"), "kind.own", "kind.worded")
    shared = keys.groupBy("key").agg(F.min("h0").alias("low"), F.max("h0").alias("high"), F.max("own").alias("any")).where("low < high and any")
    shared = saved(shared.select("key"))
    pairs = keys.join(broadcast_small(shared.hint("shuffle_hash"), shared.count(), SENT_KEYS), "key").select("key", "worded", "h0").distinct()
    about = keyed.where("keys is not null").select("h0", "keys.words", *[f"keys.{m}" for m in MARKS]).distinct()
    return saved(pairs.join(about, "h0").select("key", "worded", "h0", "words", *MARKS))


def _near_earlier(lines: DataFrame, linked: DataFrame, first: DataFrame, edits: int) -> DataFrame:
    """Digests of the lines that are near to an earlier line which is near to none before it.

    ``linked`` are the keys that lines share.  Lines often share many keys with
    the same other lines.  Such keys count as one, so a text is sent once for
    each set of lines it may be near to.
    """
    a, b = linked.alias("a"), linked.alias("b")
    most = word_edits(F.greatest("a.words", "b.words"))
    longer = F.when(F.col("a.worded"), most).otherwise(2 * edits)
    changed = F.greatest(*[F.bit_count(F.col(f"a.{m}").bitwiseXOR(F.col(f"b.{m}"))) for m in MARKS])
    alike = (F.abs(F.col("a.words") - F.col("b.words")) <= longer) & (changed <= 2 * F.greatest(longer, F.lit(2 * edits)))
    same_key = (F.col("a.key") == F.col("b.key")) & (F.col("a.worded") == F.col("b.worded"))
    some = saved(a.join(b, same_key & (F.col("a.h0") != F.col("b.h0")) & alike, "left_semi"))

    wanted = saved(first.join(some.select("h0").distinct(), "h0", "left_semi"))
    n_texts = wanted.count()
    chosen = lines.join(broadcast_small(wanted, n_texts), [*DIGEST, "place"], "left_semi")
    texts = chosen.select(*DIGEST, "place", "line", word_string(word_hashes(F.col("line"))).alias("spelled"))
    sets = some.groupBy("key").agg(F.sum(F.xxhash64("h0").bitwiseAND((1 << 40) - 1)).alias("total"), F.bit_xor("h0").alias("mix"))
    members = some.join(sets, "key").select("worded", "total", "mix", "h0", "words", *MARKS).distinct()
    text = F.when(F.col("worded"), F.col("spelled")).otherwise(F.col("line"))
    told = saved(members.join(broadcast_small(texts, n_texts, SENT_TEXTS), "h0").select(*members.columns, "h1", "place", text.alias("text")))

    def with_near_earlier(later: DataFrame, earlier: DataFrame) -> DataFrame:
        a, b = later.alias("a"), earlier.alias("b")
        close = F.call_function("levenshtein", F.col("a.text"), F.col("b.text"), F.when(F.col("a.worded"), most).otherwise(edits)) >= 0
        same = (F.col("a.worded") == F.col("b.worded")) & (F.col("a.total") == F.col("b.total")) & (F.col("a.mix") == F.col("b.mix"))
        found = a.join(b, same & (F.col("b.place") < F.col("a.place")) & alike & close, "left_semi")
        return saved(found.select(*DIGEST).distinct())

    follow = with_near_earlier(told, told)
    few = broadcast_small(follow, follow.count())
    return with_near_earlier(told.join(few, list(DIGEST), "left_semi"), told.join(few, list(DIGEST), "left_anti"))


def dedup_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", edits: int = 1, min_words: int = 1, near_chars: int = 10, counts: bool = True,
) -> DataFrame:
    """``docs`` with every repeated or nearly repeated line removed from ``text`` but for its first occurrence.

    With ``counts``, ``n_lines`` counts a text's lines and ``n_removed`` those
    taken out, in place of columns of these names; all other columns stay as
    they are.  Null texts stay null.  A document whose lines are all known
    already stays, with an empty text.  Rows with a null key are left alone.
    Rows that share a key each lose their own lines, and rows equal in key and
    text count as one document.
    """
    gone = saved(repeated_lines(docs, key, text, edits, min_words, near_chars))
    body = F.col(f"d.`{text}`")
    joined = docs.alias("d").join(
        broadcast_small(gone, gone.count()).alias("g"), (F.col(f"d.`{key}`") == F.col("g.id")) & (F.xxhash64(body) == F.col("g.body")), "left",
    )
    rest = F.array_join(F.filter(F.split(body, "\n"), lambda x, i: ~F.array_contains("g.lines", i)), "\n")
    added = {
        "n_lines": F.coalesce(F.size(F.split(body, "\n")), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("g.lines"), F.lit(0)).cast("long"),
    } if counts else {}
    kept = [F.when(F.col("g.lines").isNull(), body).otherwise(rest).alias(c) if c == text else F.col(f"d.`{c}`") for c in docs.columns if c.lower() not in added]
    return joined.select(*kept, *[value.alias(name) for name, value in added.items()])
