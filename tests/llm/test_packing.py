"""Packing documents into token sequences; the texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dinestat.llm.packing import encoder, pack_documents, place, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def test_ids_equal_those_of_the_tokenizers_library(vocabulary):
    exact, encode = Tokenizer.from_file(f"{vocabulary}.json"), encoder(read_vocabulary(vocabulary))
    rng = random.Random(3)
    bits = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "'s", "'", "a", "bee", "é", "é", "12", "½",
            "<|endoftext|>", ".", "_", "字", "\U0001f600", "\r\n"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(500)]
    texts += ["".join(rng.choice(bits) for _ in range(200_000)), " " * 300_000, "x" * 200_000, "word " * 60_000]
    for text in texts:
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids, text[:60]


def test_every_piece_has_its_place(spark, vocabulary):
    exact = Tokenizer.from_file(f"{vocabulary}.json")
    rng = random.Random(4)
    texts = [None, "", "a b c", "long " * 500, "x" * 4000] + ["word " * rng.randint(0, 60) for _ in range(400)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(7, texts[7], "x", 0), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, piece int")
    pieces = pack_documents(docs, vocabulary, length=64).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id or 0, p.piece)):
        found = np.frombuffer(bytes(p.ids), "<u4").tolist()
        assert len(found) == p.length <= 64
        if p.doc_id != 7:
            own = ids.setdefault(p.doc_id, [])
            assert len(own) == p.start and (p.piece == 0 or p.length == 64)
            own += found
    assert ids == {i: exact.encode(t or "", add_special_tokens=False).ids + [0] for i, t, _, _ in rows if i != 7}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(p.length for p in pieces) / 64 + 3


def test_no_documents(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []


def test_placing_minimises_the_sum_of_squares():
    rng = np.random.default_rng(5)
    sizes, length = rng.integers(1, 31, 300), 30
    sequence, offset, room = place(sizes, length)
    left, rooms = {}, np.zeros(length + 1, int)
    for i in np.argsort(-sizes, kind="stable"):
        def squares(before: int) -> int:
            after = rooms.copy()
            after[before] -= 1
            after[before - sizes[i]] += 1
            return int((after[1:] ** 2).sum())
        fits = {r: squares(r) for r in set(left.values()) if r >= sizes[i]}
        before = left.get(sequence[i], length)
        assert offset[i] == length - before
        if fits:
            assert squares(before) == min(fits.values()) and sequence[i] in left
            rooms[before] -= 1
        left[sequence[i]] = before - sizes[i]
        rooms[before - sizes[i]] += before > sizes[i]
    assert room.tolist() == [left[i] for i in range(len(room))]
