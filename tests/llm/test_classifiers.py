"""Text classifiers on made-up languages and labels, held out from learning."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dinestat.llm import language
from dinestat.llm.language import (
    CLASSES, RunCosts, fit_model, fit_models, identify_languages, letter_runs, log_chances)
from dinestat.llm.quality import score_quality
from dinestat.llm.toxicity import score_toxicity

SYLLABLES = {"aa": "ka lo mi ru".split(), "bb": "sch ung ér ö".split(), "cc": "да не при".split()}


def words(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n)]


def test_character_runs_stop_at_text_ends():
    texts = pa.array(["Ab, c", None, "b", "1 é"])
    (first, codes, starts), = letter_runs(texts)
    a, b, c = 1, 2, 3
    assert (first, starts.tolist()) == (0, [0, 4, 4, 5, 6])
    assert codes[:5].tolist() == [a, a * 64 + b, a * 4096 + b * 64, a * 64 ** 3 + b * 4096 + c, b]


def test_probabilities_after_each_context_sum_to_one():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, CLASSES ** 4, 3000) & 0x0C71C7)
    model = fit_model("x", codes, rng.integers(1, 9, len(codes)))
    for context in (codes[0] >> 6, 5):
        every = context * CLASSES + np.arange(CLASSES)
        assert np.exp(log_chances(model.levels, every)).sum() == pytest.approx(1, abs=1e-3)


def plain_chance(counts: dict[str, int], run: str) -> float:
    """Interpolated Kneser-Ney, written out: the chance of a run's last character."""
    if not run:
        return 1 / CLASSES
    once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
    off = once / (once + 2 * twice) if once and twice else 0.5
    after = [n for r, n in counts.items() if r[:-1] == run[:-1]]
    lower = plain_chance(Counter(r[1:] for r in counts), run[1:])  # a shorter run counts by its different predecessors
    return (max(counts.get(run, 0) - off, 0) + off * len(after) * lower) / sum(after) if after else lower


def test_costs_equal_plain_kneser_ney(monkeypatch):
    rng = random.Random(7)
    langs = {lang: Counter("".join(rng.choice(letters) for _ in range(4)) for _ in range(300))
             for lang, letters in {"x": "abcab", "y": "bcdee", **{f"z{i}": "abcdef" for i in range(9)}}.items()}

    def code(run):
        return sum((ord(c) - 96) << (6 * i) for i, c in enumerate(reversed(run)))

    rows = [(lang, code(run), n) for lang, counts in langs.items() for run, n in counts.items()]
    rng.shuffle(rows)
    models = fit_models(pa.table(dict(zip(("lang", "code", "n"), map(list, zip(*rows))))))
    assert [m.lang for m in models] == sorted(langs)
    for kept in (language.KEPT_LOGS, 1):
        monkeypatch.setattr(language, "KEPT_LOGS", kept)
        costs = RunCosts(models)
        for _ in range(5):
            runs = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(40)]
            at = costs.rows(np.array([code(r) for r in runs]))
            got = costs.logs[at]
            expected = [[np.log(plain_chance(langs[m.lang], r)) for m in models] for r in runs]
            assert np.allclose(got, expected, atol=1e-5)


def test_languages(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, lang, 40)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    examples = spark.createDataFrame(rows + [(90, None, "aa"), (91, "ka", None)], "doc_id int, text string, lang string")
    tests = [(i, " ".join(words(rng, lang, 3)).upper(), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    odd = [(100, None), (101, ""), (102, "42 -- !"), (103, "qzx wvj xqz jjw " * 20)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in tests] + odd, "doc_id int, text string")
    got = {r.doc_id: r for r in identify_languages(docs, examples).collect()}
    assert [got[i].lang_pred for i, *_ in tests] == [lang for *_, lang in tests]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert got[103].lang_pred != "und" and got[103].unlike and not got[0].unlike
    assert {r.lang_pred for r in identify_languages(docs, examples.where("false")).collect()} == {"und"}


@pytest.mark.parametrize(("score", "column"), [(score_toxicity, "toxic"), (score_quality, "quality")])
def test_held_out_labels(spark, score, column):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        text = words(rng, "aa", rng.randint(10, 60))
        if i % 4 == 0:
            text[3:3] = [f"rude{rng.choice('xyz')}"] * 2 + ["BAD!!", "12-34"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t, 7.0) for i, t, _ in rows] + [(900, None, 1.0), (901, "", 1.0)],
                                 "doc_id int, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(0, None), (None, 1)], f"doc_id int, {column} int")
    got = {r.doc_id: r.score for r in score(docs, labels).collect()}
    held = [(got[i] >= 0.5) == y for i, _, y in rows if i % 3 == 0]
    assert np.mean(held) > 0.95 and all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
    kept = score(docs, labels, keep=["score"]).where("doc_id = 3").first()
    assert kept.kept.score == 7.0 and kept.score == got[3]
    assert {r.score for r in score(docs, labels.where("false")).collect()} == {0.5}
