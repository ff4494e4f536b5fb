"""The language of texts, by a character model of each language.

The models are interpolated Kneser-Ney models of four characters, counted over
all example texts. Letters are hashed to 63 classes, so a run of four fits 24
bits and the size of a model has a bound in any script. A model holds only the
runs that its language has, as sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text_arrays
from .text_arrays import text_runs

ORDER = 4
BITS = 6  # of a letter class
CLASSES = 1 << BITS
# A text is unlike its language if it costs more per character than the
# language's examples: by half a standard deviation for very long texts, and
# by this many standard errors more for short ones.
UNLIKE = (0.5, 4.0)
# Characters further on add no confidence to a score.
EVIDENCE = 50
NO_LANGUAGE = "und"
# Log probabilities that a task keeps for the runs it met, of all languages.
KEPT_LOGS = 1 << 22
# Languages whose costs are added up at a time.
_STRIP = 8


@cache
def letter_classes() -> np.ndarray:
    """The class of every code point: 0 for what is no letter, 1 to 26 for
    a to z in either case, and a hash of the lower-case letter for others."""
    classes = np.zeros(0x110000, "u1")
    for point in range(len(classes)):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            classes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return classes


def _readable(texts: pa.Array) -> pa.Array:
    """The same texts, with bytes that are no UTF-8 replaced."""
    return pa.array([(t or b"").decode("utf-8", "replace") for t in texts.cast(pa.binary()).to_pylist()], pa.string())


_NONE = np.zeros(ORDER - 1, "i4")


def _codes(points: np.ndarray, at: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of the texts that start ``at`` these code points, where each
    text starts in them, and the last letters. ``last`` are those before the first text."""
    letters = letter_classes()[points]
    before = np.append(np.zeros(1, "u1"), letters[:-1])[:len(letters)]
    before[at[:-1][at[:-1] < len(letters)]] = last[-1]
    kept = np.flatnonzero((letters > 0) | (before > 0))
    starts = np.searchsorted(kept, at)
    # Blanks before each text keep it apart from the one before.
    places = np.arange(len(kept)) + np.repeat(np.arange(1, len(at)) * (ORDER - 1), np.diff(starts))
    line = np.zeros(len(kept) + len(at) * (ORDER - 1), "i4")
    line[:ORDER - 1] = last
    line[places] = letters[kept]
    codes = line.copy()
    for back in range(1, ORDER):
        codes[back:] |= line[:-back] << (BITS * back)
    return codes[places], starts, line[len(kept):len(kept) + ORDER - 1]


def letter_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first text's index, the code of the ``ORDER``
    characters that end at each character, and where each text starts in
    them. What lies between words counts as one blank, and so does what
    precedes a text. A very long text comes in several runs with the same index."""
    for first, data, at in text_runs(texts):
        if len(data) > text_arrays.RUN_BYTES:
            begin, last = 0, _NONE
            while begin < len(data):
                end = begin + text_arrays.RUN_BYTES
                while end < len(data) and data[end] & 0xC0 == 0x80:  # within a character
                    end += 1
                points = np.frombuffer(data[begin:end].tobytes().decode("utf-8", "replace").encode("utf-32-le"), "u4")
                codes, starts, last = _codes(points, np.array([0, len(points)]), last)
                yield first, codes, starts
                begin = end
            continue
        try:
            points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), "u4")
        except UnicodeDecodeError:
            for text, codes, starts in letter_runs(_readable(texts.slice(first, len(at) - 1))):
                yield first + text, codes, starts
            continue
        if len(points) < len(data):
            at = np.append(0, np.cumsum((data & 0xC0) != 0x80))[at]
        codes, starts, _ = _codes(points, at, _NONE)
        yield first, codes, starts


def count_runs(examples: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang``, ``code`` and ``n``: how often each language's texts hold each
    run of characters. Rows without a text or a language are left out."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            numbers, found = langs.indices.to_numpy().astype("i8") << (BITS * ORDER), []
            for first, codes, starts in letter_runs(batch.column("text")):
                found.append(np.unique(np.repeat(numbers[first:first + len(starts) - 1], np.diff(starts)) | codes,
                                       return_counts=True))
            if found:
                keys, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([f[1] for f in found]), minlength=len(keys)).astype("i8")
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys >> (BITS * ORDER))),
                     pa.array((keys & (CLASSES ** ORDER - 1)).astype("i4")), pa.array(n)], ["lang", "code", "n"])

    texts = examples.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    return texts.dropna().mapInArrow(run, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


class Runs(NamedTuple):
    """The runs of one length that a language has."""
    codes: np.ndarray     # sorted
    logs: np.ndarray      # log probability of the last character after the others
    contexts: np.ndarray  # sorted codes of the runs without their last character
    fallback: np.ndarray  # for each of them, what falling back to a shorter run costs


@dataclass
class LanguageModel:
    lang: str
    levels: list[Runs]  # from single characters to the longest runs
    mean: float         # cost of a character in the examples, and its standard deviation
    spread: float


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value would stand in sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_chances(levels: list[Runs], codes: np.ndarray) -> np.ndarray:
    """Log probability of each run's last character after the ones before."""
    out = np.full(len(codes), -np.log(CLASSES))
    for length, level in enumerate(levels, 1):
        own = codes & (CLASSES ** length - 1)
        at, known = _look_up(level.contexts, own >> BITS)
        out += np.where(known, level.fallback[at], 0)
        at, known = _look_up(level.codes, own)
        out[known] = level.logs[at[known]]
    return out


def fit_model(lang: str, codes: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The model of a language's counted runs, whose codes are sorted."""
    # Shorter runs count by how many characters precede them.
    kinds = [(codes, counts)]
    for length in range(ORDER - 1, 0, -1):
        kinds.append(np.unique(kinds[-1][0] & (CLASSES ** length - 1), return_counts=True))
    levels = []
    for own, n in reversed(kinds):
        off = _discount(n)
        contexts, first, follow = np.unique(own >> BITS, return_index=True, return_counts=True)
        total = np.add.reduceat(n, first)
        back = off * follow / total
        chances = np.maximum(n - off, 0) / np.repeat(total, follow) + np.repeat(back, follow) * np.exp(log_chances(levels, own))
        levels.append(Runs(own, np.log(chances).astype("f4"), contexts, np.log(back).astype("f4")))
    logs = levels[-1].logs.astype(float)
    mean = -(counts @ logs) / counts.sum()
    return LanguageModel(lang, levels, mean, np.sqrt(counts @ (logs + mean) ** 2 / counts.sum()))


def fit_models(counts: pa.Table) -> list[LanguageModel]:
    """A model for each ``lang`` of the counted runs, by name."""
    counts = counts.sort_by([("lang", "ascending"), ("code", "ascending")])
    langs = counts.column("lang").combine_chunks().dictionary_encode()
    codes, n = counts.column("code").to_numpy(), counts.column("n").to_numpy()
    ends = np.cumsum(np.bincount(langs.indices.to_numpy(), minlength=len(langs.dictionary)))
    return [fit_model(lang, codes[end - size:end], n[end - size:end])
            for lang, end, size in zip(langs.dictionary.to_pylist(), ends, np.diff(ends, prepend=0))]


class RunCosts:
    """What each run of characters costs in every language, worked out when a
    run is first met. Texts have few different runs, so nearly all are known."""

    def __init__(self, models: list[LanguageModel]):
        self.models = models
        self.places = np.zeros(CLASSES ** ORDER, "i4")
        self._forget()

    def _forget(self) -> None:
        self.places[:] = 0
        self.logs = np.zeros((1, len(self.models)))

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """The row of ``logs`` for each code."""
        new = np.unique(codes[self.places[codes] == 0])
        if len(new) and (len(self.logs) + len(new)) * len(self.models) > KEPT_LOGS:
            self._forget()
            new = np.unique(codes)
        if len(new):
            self.places[new] = len(self.logs) + np.arange(len(new))
            logs = np.stack([log_chances(m.levels, new) for m in self.models], axis=1)
            self.logs = np.concatenate([self.logs, logs])
        return self.places[codes]

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the mean cost of a character in each language, and the
        number of characters."""
        costs, sizes = np.zeros((len(texts), len(self.models))), np.zeros(len(texts), "i8")
        for first, codes, starts in letter_runs(texts):
            rows, n = self.rows(codes), np.diff(starts)
            full = np.flatnonzero(n)
            for lang in range(0, len(self.models) if len(full) else 0, _STRIP):
                some = slice(lang, lang + _STRIP)
                costs[first + full, some] -= np.add.reduceat(self.logs[:, some].take(rows, axis=0), starts[full], axis=0)
            sizes[first:first + len(n)] += n
        return costs / np.maximum(sizes, 1)[:, None], sizes


def identify_languages(docs: DataFrame, examples: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, ``lang_pred`` (the language whose model
    finds the text most likely), ``score`` (0 to 1, its probability among the
    known languages), ``cross_entropy`` (nats a character) and ``unlike``:
    the text is less likely than that language's texts are, so it may be in a
    language that no example has.

    The models are counted over all rows of ``examples`` that have a text and
    a language. A text that is null or has no letter gets ``NO_LANGUAGE`` and
    score 0, and so does every text if there are no examples. Of equally
    likely languages the first by name is taken. Rows may repeat. Very long texts
    are read whole, piece by piece. Without documents the result is empty.
    """
    # A row for each run of letter classes that a language has, so of bounded number.
    shared = docs.sparkSession.sparkContext.broadcast(fit_models(count_runs(examples, text_col, lang_col).toArrow()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        known = RunCosts(models)
        usual = np.array([(m.mean, m.spread) for m in models]).reshape(-1, 2).T
        for batch in batches:
            best, score, cost = np.zeros(len(batch), "i8"), np.zeros(len(batch)), np.zeros(len(batch))
            sizes = np.zeros(len(batch), "i8")
            if models:
                costs, sizes = known.cross_entropies(batch.column("text"))
                best, cost = costs.argmin(1), costs.min(1)
                score = 1 / np.exp((cost[:, None] - costs) * np.minimum(sizes, EVIDENCE)[:, None]).sum(1)
            none = sizes == 0
            mean, spread = usual[:, best] if models else np.zeros((2, len(batch)))
            unlike = none | (cost > mean + spread * (UNLIKE[0] + UNLIKE[1] / np.sqrt(np.maximum(sizes, 1))))
            names = pa.array([*(m.lang for m in models), NO_LANGUAGE]).take(pa.array(np.where(none, len(models), best)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), names, pa.array(np.where(none, 0, score)), pa.array(cost, mask=none), pa.array(unlike)],
                ["id", "lang_pred", "score", "cross_entropy", "unlike"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"id {kind}, lang_pred string, score double, cross_entropy double, unlike boolean").withColumnRenamed("id", id_col)
