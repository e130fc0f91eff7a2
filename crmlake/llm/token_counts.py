"""Token counts of whole documents, with long ones encoded in overlapping chunks.

Encoding a very long text at once needs memory in proportion to it.  A long
document is therefore cut into overlapping chunks.  Two neighbours are
spliced where both start a new word piece at the same character: from there
on the tokenizer, which reads from left to right and never merges across
pieces, gives the same tokens for the chunk as for the whole text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm import vocab

# Pieces at a chunk's end that may look different once the text goes on: a
# white-space run, a contraction or the parts of a cut special token.
UNSETTLED = 4


def _pieces(tokenizer, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start characters of the word pieces of ``text``, and the number of tokens before each."""
    encoded = tokenizer.encode(text, add_special_tokens=False)
    starts = np.fromiter((x[0] for x in encoded.offsets), np.int64, len(encoded.ids))
    # A special token has no word number; it is a piece of its own.
    numbers = np.fromiter((-1 if x is None else x for x in encoded.word_ids), np.int64, len(encoded.ids))
    new = np.ones(len(starts), bool)
    new[1:] = (numbers[1:] != numbers[:-1]) | (numbers[1:] < 0) | (starts[1:] < starts[:-1])
    first = np.flatnonzero(new)
    return starts[first], np.append(first, len(starts))


def count_in_chunks(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total, begin, size = 0, 0, chunk
    starts, before = _pieces(tokenizer, text[:size])
    first = 0  # index of the chunk's first piece that is not counted yet
    while begin + size < len(text):
        end, wide = begin + size, overlap
        while True:
            next_begin = max(begin, end - wide)
            next_size = chunk + end - next_begin
            next_starts, next_before = _pieces(tokenizer, text[next_begin : next_begin + next_size])
            settled = starts[first : max(first, len(starts) - UNSETTLED)] + begin
            common, mine, theirs = np.intersect1d(settled, next_starts + next_begin, return_indices=True)
            if len(common) or next_begin == begin:
                break
            wide *= 2
        if len(common):
            splice = first + int(mine[-1])
            total += int(before[splice] - before[first])
            first = int(theirs[-1])
        else:  # the chunk was encoded again from its start, with more text behind it
            first = int(np.searchsorted(next_starts + next_begin, starts[first] + begin))
        begin, size, starts, before = next_begin, next_size, next_starts, next_before
    return total + int(before[-1] - before[first])


def token_counts(
    docs: DataFrame, definition: str, text: str = "text", chunk: int = 32_768, overlap: int = 1_024,
) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of each whole text by the tokenizer file's text ``definition``.

    No begin, end or padding tokens are added; the strings of special tokens
    inside a text count as those tokens.  Null and empty texts have none.
    A column of ``docs`` named ``n_tokens`` is replaced.
    """
    handed = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counts = vocab.word_counts(handed.value)
        return pd.Series([
            0 if not x else counts.count(x) if len(x) <= chunk else count_in_chunks(counts.tokenizer, x, chunk, overlap)
            for x in texts
        ], dtype="int64")

    return docs.withColumn("n_tokens", counted(F.col(f"`{text}`")))
