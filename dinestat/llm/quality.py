"""Quality scores by a support vector machine on naive Bayes features.

Word and token-shape n-grams that a text holds are scaled by how much more
often good texts hold them than bad ones (the log-count ratio), and a linear
hinge-loss model is fitted to that by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled_texts import FEATURE_BITS, feature_numbers, fit_weights, score_texts, sigmoid
from .text_arrays import byte_class, fold_table, grams, hash_words, text_pieces, word_bounds

MAX_EXAMPLES = 8000
SMOOTHING = 1.0
COST = 1.0
PASSES = 12
SHAPE_GRAMS = 4

_FOLD = fold_table()
_TOKEN = ~byte_class((32, 32), (9, 13))
# A token's shape: letters as a or A, digits as 0, blanks as one blank.
_SHAPE = np.arange(256, dtype="u1")
for _low, _high, _as in ((97, 122, 97), (128, 255, 97), (65, 90, 65), (48, 57, 48), (9, 13, 32)):
    _SHAPE[_low:_high + 1] = _as
_REPEATED = np.uint64(0xD6E8FEB86659FD93)


def token_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Tokens, pairs of tokens, and runs of one to four token shapes, where a
    token equal to the one before it has a shape of its own."""
    before = -1
    for first, data, at in text_pieces(texts, _TOKEN, overlap=SHAPE_GRAMS + 1):
        starts, ends, words_at = word_bounds(data, at, _TOKEN)
        words = hash_words(_FOLD[data], starts, ends)
        shape = _SHAPE[data]
        changes = np.append(True, shape[1:] != shape[:-1])[:len(shape)]
        changes[at[:-1][at[:-1] < len(shape)]] = True
        shape_at = np.append(0, np.cumsum(changes))[at]
        shape = shape[changes]
        shapes = hash_words(shape, *word_bounds(shape, shape_at, _TOKEN)[:2])
        text = np.repeat(np.arange(len(at) - 1), np.diff(words_at))
        shapes[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])] = _REPEATED
        found = [(words, np.arange(len(words))), grams(words, words_at, (1,)), (shapes * _REPEATED, np.arange(len(words)))]
        found += [grams(shapes, words_at, tuple(range(1, n))) for n in range(2, SHAPE_GRAMS + 1)]
        if first == before:  # the first token's are known from the piece before, and its shape depends on that
            found = [(hashes[at > 0], at[at > 0]) for hashes, at in found]
        before = first
        yield (first, len(words_at) - 1, np.concatenate([text[f[1]] for f in found]),
               feature_numbers(np.concatenate([f[0] for f in found])))


def log_count_ratios(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each feature, the log of its share in texts marked 1 over its share
    in those marked 0; zero where no example has it."""
    n_features = 1 << FEATURE_BITS
    with_feature = [np.bincount(np.concatenate([e for e, y in zip(examples, labels) if y == label] or [np.zeros(0, "i4")]),
                                minlength=n_features) for label in (0, 1)]
    zero, one = ((c + SMOOTHING) / ((labels == label).sum() + 2 * SMOOTHING) for label, c in enumerate(with_feature))
    return np.where(with_feature[0] + with_feature[1] > 1, np.log(one / zero), 0.0)


def fit_support_vectors(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of a hinge-loss model over scaled features, then its constant
    term and the slope and offset that turn margins into probabilities."""
    ratios = log_count_ratios(examples, labels)
    n_features = len(ratios)
    examples = [e[ratios[e] != 0] for e in examples]
    signs = np.where(labels == 1, 1.0, -1.0)
    # Each class weighs the same in total.
    limits = COST * len(labels) / (2 * np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()))
    weights, constant, alphas = np.zeros(n_features), 0.0, np.zeros(len(labels))
    scaled = [ratios[e] / np.sqrt(len(e) + 1) for e in examples]
    norms = np.array([(x * x).sum() + 1 for x in scaled])
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(labels)):
            at, x = examples[i], scaled[i]
            slope = signs[i] * (weights[at] @ x + constant) - 1
            new = min(max(alphas[i] - slope / norms[i], 0), limits[i])
            if new != alphas[i]:
                step = (new - alphas[i]) * signs[i]
                weights[at] += step * x
                constant += step
                alphas[i] = new
    margins = np.array([weights[at] @ x + constant for at, x in zip(examples, scaled)])
    slope, offset = _calibrate(margins, labels)
    return np.concatenate([weights * ratios, [constant, slope, offset]])


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the margins, by gradient steps,
    with labels held a little off 0 and 1 so that a clean split stays finite."""
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    wanted = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    slope, offset = 2.0, 0.0
    for _ in range(100):
        p = sigmoid(slope * margins + offset)
        gap, spread = p - wanted, p * (1 - p) + 1e-9
        hessian = np.array([[(spread * margins ** 2).sum(), (spread * margins).sum()],
                            [(spread * margins).sum(), spread.sum()]]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, [(gap * margins).sum(), gap.sum()])
        slope, offset = slope - np.clip(step[0], -1, 1), offset - np.clip(step[1], -1, 1)
    return float(slope), float(offset)


def _to_score(sums: np.ndarray, counts: np.ndarray, constants: np.ndarray) -> np.ndarray:
    constant, slope, offset = constants[:3]
    return sigmoid(slope * (sums / np.sqrt(counts + 1) + constant) + offset)


def score_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_examples: int = MAX_EXAMPLES,
                  keep: Sequence[str] = ()) -> DataFrame:
    """The id and ``score`` (0 to 1, higher means likelier good) of every
    row of ``docs``, learned from the rows that ``labels`` marks 1 or 0, and the
    columns in ``keep`` as the struct ``kept``.

    Null and empty texts get the score of no evidence. Copies get equal
    scores. Very long texts are read whole, piece by piece. Without documents the
    result is empty. At most ``max_examples`` labelled rows are learned from; with no
    labels of both kinds every score is 0.5.
    """
    weights = fit_weights(docs, labels, id_col=id_col, text_col=text_col, label_col=label_col,
                          max_examples=max_examples, features=token_features, fit=fit_support_vectors)
    return score_texts(docs, id_col=id_col, text_col=text_col, features=token_features, weights=weights,
                       to_score=_to_score, keep=keep)
