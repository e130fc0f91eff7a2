"""Packing tokenised documents into training sequences of one length.

Each task keeps a fixed number of open sequences.  A document's remainder
goes to the open sequence that it fills best; when it fits into none, the
fullest is closed and makes room.  At the end the open sequences are poured
together.  Tasks never exchange tokens, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.llm import vocab

#: Bytes of an id.
ID = 4
Piece = tuple[int, int, bytes, int]  # row of the document, start in it, ids, its number of tokens


@dataclass
class Window:
    """An open sequence."""

    pieces: list[Piece] = field(default_factory=list)
    filled: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.filled += len(piece[2]) // ID


class Packer:
    """Packs documents into sequences of ``length`` tokens with ``windows`` open at a time.

    A sequence is closed with up to ``slack`` free places; with more, it is
    filled up with the beginning of the document that didn't fit.
    """

    def __init__(self, length: int = 2048, windows: int = 64, slack: int = 8) -> None:
        self.length, self.windows, self.slack = length, windows, slack
        self.open: list[Window] = []

    def add(self, key: int, ids: bytes) -> Iterator[Window]:
        """Take a document; yields the sequences that are complete."""
        total, start = len(ids) // ID, 0
        while total - start >= self.length:
            yield Window([(key, start, ids[ID * start : ID * (start + self.length)], total)], self.length)
            start += self.length
        while start < total:
            need = total - start
            fits = [w for w in self.open if self.length - w.filled >= need]
            if fits:
                window = max(fits, key=lambda w: w.filled)
            elif len(self.open) < self.windows:
                self.open.append(window := Window())
            else:
                window = max(self.open, key=lambda w: w.filled)
                if self.length - window.filled <= self.slack:
                    self.open.remove(window)
                    yield window
                    continue
            size = min(need, self.length - window.filled)
            window.add((key, start, ids[ID * start : ID * (start + size)], total))
            start += size
            if window.filled == self.length:
                self.open.remove(window)
                yield window

    def finish(self) -> Iterator[Window]:
        """Pour the open sequences together; the last tokens go to sequences whose lengths are powers of two."""
        left = sum(w.filled for w in self.open)
        pieces = [p for w in sorted(self.open, key=lambda w: -w.filled) for p in w.pieces][::-1]
        self.open = []
        while left:
            size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            window = Window()
            while window.filled < size:
                key, start, ids, total = pieces.pop()
                room = size - window.filled
                if len(ids) // ID > room:
                    pieces.append((key, start + room, ids[ID * room :], total))
                    ids = ids[: ID * room]
                window.add((key, start, ids, total))
            left -= size
            yield window


def pack_documents(
    docs: DataFrame, definition: str, end_id: int = 1, length: int = 2048, windows: int = 64, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    A document's tokens are those of the tokenizer file's text ``definition``
    followed by ``end_id``; a null text is an empty one.  ``start`` counts the
    document's tokens before the piece, ``ids`` holds its tokens as
    little-endian 32-bit integers, ``doc_tokens`` is the document's length,
    ``sequence_id`` names the sequence and ``offset`` is the piece's place in
    it.  Every token lies in exactly one piece.  Repeated rows are packed as
    documents of their own.
    """
    handed = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocab.word_ids(handed.value)
        packer, number = Packer(length, windows), TaskContext.get().partitionId() << 36
        rows: list[tuple] = []

        def keep(done: Iterable[Window]) -> None:
            nonlocal number
            for window in done:
                offset = 0
                for doc, start, ids, total in window.pieces:
                    rows.append((doc, start, len(ids) // ID, ids, total, number, offset))
                    offset += len(ids) // ID
                number += 1

        def out() -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            return frame.astype({"id": "Int64"})

        for batch in batches:
            for doc, body in zip(batch["id"].tolist(), batch["text"], strict=True):
                keep(packer.add(None if doc is None or doc != doc else int(doc), words.encode(body or "") + end))
                if len(rows) >= 5_000:
                    yield out()
        keep(packer.finish())
        yield out()

    columns = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return columns.mapInPandas(packed, schema).withColumnRenamed("id", key)
