"""Token ids, counts and packed sequences against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crmlake.llm import vocab
from crmlake.llm.packing import Packer, pack_documents
from crmlake.llm.token_counts import count_in_chunks, token_counts

PARTS = [
    "the", "The", "don't", "we'll", " ", "  ", "\n", "\n\n", "\t", " \n", "\r\n", "\x0b", "\x1c", "\x1f ", "\x00", "\u00a0", "\u2003", "\u0085",
    "123", "4", "é", "e\u0301", "\u0301", "İ", "Σς", "漢字", "😀", "👩‍👩‍👧", "!?", "...", "'", "'r", "e", "<|endoftext|>", "<|startoftext|>", "<|end", "of", "text|>", "ab" * 40, "\u200b", "ẞ", "Èa", "ı", "ŉ", "ǅ", "ªº", "***", "_", "`", "|", ">",
]


def odd_texts(count, longest, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(PARTS) for _ in range(draw.randrange(longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def byte_level():
    return vocab.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def word_level():
    return vocab.tokenizer_file("word_bpe_49k.json")


def test_words_encoded_once_give_the_text_s_tokens(byte_level, word_level):
    counts, ids = vocab.WordCounts(byte_level), vocab.WordIds(word_level)
    whole, words = Tokenizer.from_str(byte_level), Tokenizer.from_str(word_level)
    for text in ["", " ", "a", " a", "a ", "\n", *odd_texts(4000, 12, 1)]:
        assert counts.count(text) == len(whole.encode(text, add_special_tokens=False).ids), repr(text)
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == words.encode(text, add_special_tokens=False).ids, repr(text)


def test_chunks_are_spliced_exactly(byte_level):
    whole = Tokenizer.from_str(byte_level)
    texts = odd_texts(150, 400, 2) + ["a" * 5000, " " * 3000 + "x" + " " * 2000, "word " * 800, "'re" * 900, "x" * 700 + " y" * 700, "<|endoftext|>" * 200]
    for text in texts:
        for chunk, overlap in ((200, 20), (64, 8)):
            assert count_in_chunks(whole, text, chunk, overlap) == len(whole.encode(text, add_special_tokens=False).ids), repr(text[:200])


def test_counts_of_a_table(spark, byte_level):
    texts = [None, "", *odd_texts(50, 300, 3)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    whole = Tokenizer.from_str(byte_level)
    found = {r.doc_id: r.n_tokens for r in token_counts(docs, byte_level, chunk=300, overlap=30).collect()}
    assert found == {k: len(whole.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert token_counts(docs.limit(0), byte_level).collect() == []


def test_every_token_is_packed_once(spark, word_level):
    draw = random.Random(4)
    texts = [None, "", "x", *odd_texts(60, 80, 5), *(" ".join(["word"] * draw.randrange(3000)) for _ in range(150))]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, "no key", 0)], "doc_id long, text string, offset int").repartition(3)
    rows = pack_documents(docs, word_level, windows=8).collect()
    words = Tokenizer.from_str(word_level)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == {None, *range(len(texts))}
    for k, text in enumerate(texts):
        pieces = sorted(by_doc[k], key=lambda r: r.start)
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()] == ids
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    padding = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        size = sum(r.length for r in pieces)
        assert 0 < size <= 2048
        padding += 0 if size.bit_count() == 1 else 2048 - size
    assert padding <= 0.01 * sum(r.length for r in rows)
    assert pack_documents(docs.limit(0), word_level).collect() == []


def test_documents_that_fit_stay_whole():
    packer = Packer(length=10, windows=2, slack=1)
    done = [w for k, size in enumerate((6, 7, 4, 3)) for w in packer.add(k, bytes(4 * size))]
    assert [[p[0] for p in w.pieces] for w in done] == [[0, 2], [1, 3]]
