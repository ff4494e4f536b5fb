"""Toxicity scores by online logistic regression over word combinations.

Single words, their stems, neighbouring words and words with one between them
are hashed to feature numbers. FTRL-proximal learning gives every weight its own rate and
leaves most of them at zero, so the model that travels to the tasks is small.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled_texts import FEATURE_BITS, feature_numbers, fit_weights, score_texts, sigmoid
from .text_arrays import byte_class, fold_table, grams, hash_words, text_pieces, word_bounds

MAX_EXAMPLES = 8000
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 1.0
PASSES = 4
# Bytes of a longer word that stand for all its endings.
STEMS = (4, 6, 8)
_STEM = np.uint64(0x9E3779B97F4A7C15)

_FOLD = fold_table()
_WORD = byte_class((48, 57), (97, 122), (128, 255))


def word_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Words, their stems, pairs of neighbours, and pairs with a word between them."""
    for first, data, at in text_pieces(texts, _WORD[_FOLD], overlap=3):
        data = _FOLD[data]
        starts, ends, at = word_bounds(data, at, _WORD)
        words = hash_words(data, starts, ends)
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        pairs, skips = grams(words, at, (1,)), grams(words, at, (2,))
        skipped = pairs[0].dtype.type(0x5851F42D4C957F2D)
        longer = [np.flatnonzero(ends - starts > n) for n in STEMS]
        stems = [hash_words(data, starts[at], starts[at] + n) * _STEM for at, n in zip(longer, STEMS)]
        yield (first, len(at) - 1, np.concatenate([text, text[pairs[1]], text[skips[1]], *[text[at] for at in longer]]),
               feature_numbers(np.concatenate([words, pairs[0], skips[0] * skipped, *stems])))


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """FTRL-proximal logistic regression; the constant term comes last and
    has no L1 penalty. Both classes weigh the same in total, so that a score
    doesn't depend on how rare toxic texts are."""
    n_features = 1 << FEATURE_BITS
    z, n = np.zeros(n_features + 1), np.zeros(n_features + 1)

    def weights(at):
        own = z[at]
        free = np.where(at == n_features, 0.0, L1)
        return -np.sign(own) * np.maximum(np.abs(own) - free, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    examples = [np.append(e, n_features) for e in examples]
    weight = len(labels) / (2 * np.bincount(labels, minlength=2))
    for _ in range(PASSES):
        for at, label in zip(examples, labels):
            w = weights(at)
            slope = (sigmoid(w.sum()) - label) * weight[label]
            grown = np.sqrt(n[at] + slope * slope)
            z[at] += slope - (grown - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    return weights(np.arange(n_features + 1))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_examples: int = MAX_EXAMPLES,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The id and ``score`` (0 to 1, higher means likelier toxic) of every
    row of ``docs``, learned from the rows that ``labels`` marks 1 or 0, and the
    columns in ``keep`` as the struct ``kept``.

    Null, empty and wordless texts get the score of no evidence. Copies get
    equal scores. Very long texts are read whole, piece by piece. Without documents
    the result is empty. At most ``max_examples`` labelled rows are learned from; with
    no labels of both kinds every score is 0.5.
    """
    weights = fit_weights(docs, labels, id_col=id_col, text_col=text_col, label_col=label_col,
                          max_examples=max_examples, features=word_features, fit=fit_ftrl)
    return score_texts(docs, id_col=id_col, text_col=text_col, features=word_features, weights=weights,
                       to_score=lambda sums, counts, constant: sigmoid(sums + constant[0]), keep=keep)
