"""Whitening embeddings with a covariance found from squares alone.

The variance of a sum of two dimensions holds their covariance:
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``. So tasks only add up squares: of
every dimension, and of every sum of two. Entries are whole numbers, taken
relative to the whole number nearest to their mean, and the sums are exact, so
the order of rows and tasks changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize

# Entries up to this size (in steps) keep every exact sum within 38 digits.
LARGEST = 1 << 40
# A direction with less than this part of all variance counts as having none.
NO_VARIANCE = 1e-12


def _whole(rows: np.ndarray, factor: int = 1) -> np.ndarray:
    """``rows`` in a type that holds the squares of sums of two entries, times
    ``factor``, without overflow."""
    largest = 2 * max(1, int(np.abs(rows).max(initial=0))) * factor
    return rows if largest ** 2 * max(rows.shape) < 1 << 62 else rows.astype(object)


def _matrices(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), dims)


def _summed(rows: DataFrame, dims: int, parts: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``parts`` over all rows: each task adds up its own, and
    Spark adds those by their position."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for m in _matrices(batches, dims):
            total = parts(m) if total is None else total + parts(m)
        if total is not None:
            exact = total.dtype == object
            values = [Decimal(v) for v in total] if exact else total
            yield pa.RecordBatch.from_pydict({"parts": pa.array([values], pa.list_(
                pa.decimal128(38, 0) if exact else pa.float64()))})

    sums = rows.select("x").mapInArrow(run, f"parts array<{kind}>").select(F.posexplode("parts").alias("at", "part"))
    return [r.total for r in sums.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()]


def covariance(fit: DataFrame, dims: int) -> tuple[int, list[int], np.ndarray]:
    """The number of rows of ``fit`` (whole numbers in the array ``x``), their
    sum in each dimension, and their covariance with the number of rows as divisor."""
    n = fit.count()
    sums = [int(s) for s in _summed(fit, dims, lambda m: m.sum(0).astype(object), "decimal(38,0)")]
    centre = [round(s / n) for s in sums]
    one, two = np.triu_indices(dims, 1)

    def squares(rows: np.ndarray) -> np.ndarray:
        near = _whole(rows - np.array(centre))
        pairs = [((near[:, i + 1:] + near[:, i:i + 1]) ** 2).sum(0) for i in range(dims - 1)]
        return np.concatenate([(near ** 2).sum(0), *pairs]).astype(object)

    total = [int(s) for s in _summed(fit, dims, squares, "decimal(38,0)")]
    # What the whole-number centre misses of each mean, times n.
    off = [s - n * c for s, c in zip(sums, centre)]
    own = [n * total[i] - off[i] ** 2 for i in range(dims)]
    matrix = np.diag([v / n ** 2 for v in own])
    for i, j, squared in zip(one.tolist(), two.tolist(), total[dims:]):
        of_sum = n * squared - (off[i] + off[j]) ** 2
        matrix[i, j] = matrix[j, i] = (of_sum - own[i] - own[j]) / (2 * n ** 2)
    return n, sums, matrix


def whiten(vectors: DataFrame, components: int = 4, *, steps: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, ``deviation`` (the squared distance of
    n times its entries from their sums, exact), ``whitened`` (its place along
    the first ``components`` principal components, each scaled to variance 1),
    and, the same in all rows, ``n``, ``explained`` (each component's part of the
    variance) and ``identity_error`` (the largest entry by which the covariance of
    ``whitened`` over the fitted vectors differs from the identity).

    Entries are rounded down to 1 / ``steps``. The covariance is that of the
    different vectors, each once. A vector that is null, or holds a null, NaN,
    infinity or an entry beyond ``LARGEST`` steps, has no row. A shorter vector
    counts as if zeros followed it. Components without variance are left out, so
    ``whitened`` may be shorter, or empty. Without a usable vector the result is empty.
    The calling process holds one number for each pair of dimensions, never a vector.
    """
    entries = F.col("vector")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        entries.isNotNull() & F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST / steps, F.lit(False))))
    rows = materialize(rows.select("id", F.transform(entries, lambda c: F.floor(c * steps).cast("long")).alias("x")),
                       "whole-vectors")
    dims = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.when(F.size("x") < dims, F.concat("x", F.array_repeat(
        F.lit(0).cast("long"), F.lit(dims) - F.size("x")))).otherwise(F.col("x")))
    fit = materialize(rows.select("x").distinct(), "different-vectors")
    if dims:
        n, sums, matrix = covariance(fit, dims)
    else:
        n, sums, matrix = fit.count(), [], np.zeros((0, 0))
    values, directions = np.linalg.eigh(matrix) if dims else (np.zeros(0), np.zeros((0, 0)))
    trace = float(np.trace(matrix))
    first = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NO_VARIANCE * trace]
    scaled = directions[:, first] / np.sqrt(values[first])
    mean = np.array([s / n for s in sums])

    def product_sums(m: np.ndarray) -> np.ndarray:
        white = (m - mean) @ scaled
        return (white.T @ white).ravel()

    error = 0.0
    if first:
        found = np.array(_summed(fit, dims, product_sums, "double")).reshape(len(first), -1) / n
        error = float(np.abs(found - np.eye(len(first))).max())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = next(_matrices([batch], dims))
            wide = _whole(m, n) if dims and max(map(abs, sums)) < 1 << 62 else m.astype(object)
            far = ((wide * n - np.array(sums, wide.dtype)) ** 2).sum(1) if dims else [0] * len(batch)
            white = ((m - mean) @ scaled).tolist() if first else [[]] * len(batch)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "deviation": pa.array([Decimal(int(d)) for d in far], pa.decimal128(38, 0)),
                "whitened": pa.array(white, pa.list_(pa.float64()))})

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>").select(
        F.col("id").alias(id_col), "deviation", "whitened", F.lit(n).cast("long").alias("n"),
        F.array(*[F.lit(float(values[i] / trace)) for i in first]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))
