"""Token ids and counts by a tokenizer file, with each distinct word encoded once.

Both tokenizers below never join characters across a blank between two
words, so a text's tokens are its words' tokens one after another.  Most
words of a corpus are common ones, and looking those up is far cheaper than
encoding them again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Distinct words remembered by a worker before it starts afresh.
REMEMBERED = 500_000
# Two white-space characters in a row: there, the tokenizer looks at more than one word.
BLANK_PAIR = re.compile(r"\s\s")
# White space and the word behind it.  The separators \x1c-\x1f count as symbols for the tokenizer.
UNIT = re.compile(r"[^\S\x1c-\x1f]*(?:\S|[\x1c-\x1f])+|\s+")
# Latin letters that lower case turns into one letter and no other normalisation changes, and the marks behind them.
# Tokenizers split between the two.
LATIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of tokenizer file ``name`` in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


class Words(dict):
    """What a tokenizer makes of each word, remembered."""

    lower = False

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = load(definition)
        self.model, self.visible = self.tokenizer.model, VisibleBytes()

    def __missing__(self, word: str):
        latin = LATIN.fullmatch(word)
        if latin is None:
            value = self.value(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif latin[2]:
            value = self[latin[1]] + self[latin[2]]
        else:  # one piece: only the merges are left to do
            piece = (word.lower() if self.lower else word).translate(self.visible)
            value = self.value([token.id for token in self.model.tokenize(piece)])
        if len(word) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


class VisibleBytes(dict):
    """The characters by which byte-level tokenizers write a character's UTF-8 bytes."""

    def __missing__(self, code: int) -> str:
        [(text, _)] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = text
        return text


class WordIds(Words):
    """Ids of a word as little-endian 32-bit integers, for tokenizers that lower the case and drop white space."""

    lower = True

    @staticmethod
    def value(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class WordCounts(Words):
    """Number of tokens of a word, for byte-level tokenizers that put a blank before its word."""

    value = staticmethod(len)

    def count(self, text: str) -> int:
        if BLANK_PAIR.search(text):
            return sum(map(self.__getitem__, UNIT.findall(text)))
        lines = text.split("\n")
        total = self["\n"] * (len(lines) - 1)
        for line in lines:
            first, *rest = line.replace(" ", "\x00 ").split("\x00") if "\x00" not in line else UNIT.findall(line) or [""]
            total += self[first] + sum(map(self.__getitem__, rest))
        return total


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


@lru_cache(maxsize=2)
def word_counts(definition: str) -> WordCounts:
    return WordCounts(definition)
