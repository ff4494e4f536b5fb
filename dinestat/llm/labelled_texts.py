"""Fitting a linear text classifier on a bounded sample of labelled rows, and
applying its weights to every text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .carried import carried

FEATURE_BITS = 20

# (texts) -> for each run of texts: index of the first text, number of texts,
# and for each feature found its text's place in the run and its number. A very
# long text may come in several runs.
Features = Callable[[pa.Array], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


def feature_numbers(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype("i4")


def _of_whole_texts(found: Iterable[tuple]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The same runs, with those of one long text made one."""
    for first, runs in groupby(found, key=itemgetter(0)):
        _, n, text, feature = next(runs)
        for run in runs:
            feature = np.union1d(feature, run[3])
            text = np.zeros(len(feature), "i8")
        yield first, n, text, feature


def fit_weights(docs: DataFrame, labels: DataFrame, *, id_col: str, text_col: str, label_col: str, max_examples: int,
                features: Features, fit: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray:
    """The weights that ``fit`` makes of up to ``max_examples`` labelled rows:
    those lowest by a hash of their id, so reruns agree. One task fits them;
    the bound on the sample is the bound on its memory. Rows with a null id,
    label or text teach nothing. Without both classes all weights are zero.

    The array has a place for each feature number, then the constant terms.
    """
    chosen = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = chosen.withColumn("turn", F.xxhash64("labelled_id")).orderBy("turn", "labelled_id").limit(max_examples)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna().join(
        F.broadcast(chosen), F.col("id") == F.col("labelled_id")).select("turn", "id", "text", "label")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, wanted = [], []
        for batch in batches:
            wanted.append(batch.column("label").to_numpy())
            for _, n, text, feature in _of_whole_texts(features(batch.column("text"))):
                found += [np.unique(f) for f in np.split(feature[np.argsort(text, kind="stable")],
                                                         np.cumsum(np.bincount(text, minlength=n))[:-1])]
        label = np.concatenate(wanted) if wanted else np.zeros(0, "i4")
        if len(np.unique(label)) == 2:
            weights = fit(found, label)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(weights[at], pa.float64())],
                                             ["feature", "weight"])

    fitted = rows.repartition(1).sortWithinPartitions("turn", "id").select("text", "label").mapInArrow(
        run, "feature long, weight double").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 4)
    weights[fitted.column("feature").to_numpy()] = fitted.column("weight").to_numpy()
    return weights


def score_texts(docs: DataFrame, *, id_col: str, text_col: str, features: Features, weights: np.ndarray,
                to_score: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                keep: Sequence[str] = ()) -> DataFrame:
    """The id and ``score`` of every row, and the columns in ``keep`` as the struct ``kept``. ``to_score`` gets, for each text, the
    sum of the weights of its distinct features, the number of features it
    has, and the constant terms."""
    at = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((at, weights[at], len(weights)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *carried(keep))
    passed = [f for f in rows.schema.fields if f.name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, size = shared.value
        weights = np.zeros(size)
        weights[at] = values
        known = weights != 0
        for batch in batches:
            scores = np.zeros(len(batch))
            for first, n, text, feature in _of_whole_texts(features(batch.column("text"))):
                keep = known[feature]
                pairs = np.unique((text[keep].astype("i8") << FEATURE_BITS) | feature[keep])
                sums = np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)], minlength=n)
                counts = np.bincount(pairs >> FEATURE_BITS, minlength=n)
                scores[first:first + n] = to_score(sums, counts, weights[1 << FEATURE_BITS:])
            yield pa.RecordBatch.from_pydict({f.name: batch.column(f.name) for f in passed} | {"score": pa.array(scores)})

    return rows.mapInArrow(run, T.StructType([*passed, T.StructField("score", T.DoubleType())])).withColumnRenamed(
        "id", id_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
