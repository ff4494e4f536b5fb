"""Very long texts are taken in pieces; what is found must not depend on where
they are cut. The texts are random words made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from dinestat.llm import decontamination, language, text_arrays
from dinestat.llm.labelled_texts import _of_whole_texts
from dinestat.llm.quality import token_features
from dinestat.llm.toxicity import word_features


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    rng = random.Random(8)
    bits = ["Ab", "ab", "ab ab ab ab ab ab", "é", "字字", "x1", "--", "1-2", "\n", "  ", "!", "Long" * 40, "\U0001f600"]
    made = ["".join(rng.choice(bits) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 400))) for _ in range(60)]
    return pa.array([None, "", *made, "a " * 2000, "b" * 3000, " " * 3000, "c" * 900 + " d " + "e" * 900 + " f"])


def found(features, texts: pa.Array) -> dict[int, set]:
    out = {i: set() for i in range(len(texts))}
    for first, n, text, feature in _of_whole_texts(features(texts)):
        for t, f in zip((first + text).tolist(), feature.tolist()):
            out[t].add(f)
    return out


@pytest.mark.parametrize("features", [word_features, token_features])
@pytest.mark.parametrize("size", [1, 50, 333])
def test_features_of_pieces(texts, monkeypatch, features, size):
    whole = found(features, texts)
    monkeypatch.setattr(text_arrays, "RUN_BYTES", size)
    assert found(features, texts) == whole


@pytest.mark.parametrize("size", [1, 50, 333])
def test_words_and_letters_of_pieces(texts, monkeypatch, size):
    def words():
        return [w.tolist() for _, hashes, at in decontamination._word_hashes(texts) for w in np.split(hashes, at[1:-1])]

    def letters():
        out = {i: [] for i in range(len(texts))}
        for first, codes, starts in language.letter_runs(texts):
            for i, own in enumerate(np.split(codes, starts[1:-1])):
                out[first + i] += own.tolist()
        return out

    whole = words(), letters()
    monkeypatch.setattr(text_arrays, "RUN_BYTES", size)
    assert (words(), letters()) == whole


def test_pieces_are_bounded():
    text = pa.array(["word " * 1_000_000])
    sizes = [len(data) for _, data, _ in text_arrays.text_pieces(text, ~text_arrays.byte_class((32, 32)), overlap=3)]
    assert max(sizes) <= text_arrays.RUN_BYTES + 100 and len(sizes) == 5
