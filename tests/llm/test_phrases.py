"""Phrase mining against a plain count; the texts are random words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from dinestat.llm import phrase_filter as pf
from dinestat.llm import phrases

LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def plain_phrases(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    total = Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                own.update(" ".join(words[i:i + size]) for i in range(len(words) + 1 - size))
    out = []
    for lang, own in counts.items():
        often = {p: n for p, n in own.items() if n >= min_count and " " in p}
        found = []
        for phrase, a in often.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {p} " and p != phrase and 100 * n >= 50 * a for p, n in often.items()):
                continue
            cuts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((1000000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, phrase.encode(), phrase, a, l, r, score))
        out += [(lang, i, phrase, a, l, r, total[lang], score)
                for i, (_, _, _, phrase, a, l, r, score) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["a", "B", "b", "cc", "É", "é", "word\x0etail", "中文", "x" * 70, "d"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randint(0, 60))) for _ in range(60)]
    return rows + rows[:5] + [("en", None), ("fr", ""), (None, None), ("long", "b a " * 300_000 + "one, two")]


def mined(spark, rows: list[tuple], **settings) -> list[tuple]:
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, a int, words int")
    got = phrases.mine_phrases(docs, **settings)
    return sorted((r.lang, r.rank, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got.collect())


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows(1)
    assert mined(spark, rows, top=25) == plain_phrases(rows, 10, 25)


def test_words_without_a_number_count_too(spark, monkeypatch):
    monkeypatch.setattr(phrases, "NUMBERED", 5)
    rows = made_up_rows(2)
    assert mined(spark, rows, min_count=4) == plain_phrases(rows, 4, 2000)


def test_no_documents(spark):
    assert mined(spark, []) == []


@pytest.mark.parametrize("bits", [1, 7, 21])
def test_filters_lose_nothing(bits):
    rng = np.random.default_rng(bits)
    numbers = rng.integers(0, 1 << bits, (5000, 3))
    keys = pf.pack(numbers, bits)
    moved = pf.permute(keys, 3 * bits)
    assert (pf.permute(moved, 3 * bits, back=True) == keys).all()
    assert (pf.unpack(keys, bits) == numbers).all()
    halves = [pf.count(part) for part in (moved[:2000], moved[2000:])]
    stored = [pf.from_filter(*pf.to_filter(*half, 3 * bits), 3 * bits) for half in halves]
    merged = dict(zip(*(a.tolist() for a in pf.merge(stored))))
    assert merged == Counter(moved.tolist())
