"""Groups of vectors with a high cosine, found through a pivot index.

Every vector is described by its nearest reference points (pivots), in order.
Vectors that point the same way have nearly the same nearest pivots. Each
vector is entered in the lists of its first few pivots; within a list, the
vectors that share enough pivots are candidates, and their exact cosine
decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .components import connected_components

# Fewest and most pivots. In between their number grows with the square root of
# the vectors' number, so that lists grow no faster than that.
PIVOTS = (256, 8192)
# Rows read for each pivot, to choose the pivots from.
SAMPLE_ROWS = 4
# Nearest pivots that describe a vector, lists it is entered in, and pivots a
# pair must share to be a candidate. On random directions in 64 dimensions
# these find 99.9 % of the pairs at a cosine of 0.9 with 256 pivots and 98.7 %
# with 2,048, and more of the closer ones.
PREFIX = 16
LISTS = 6
SHARED = 3
# A list is cut into parts of about this many vectors; a task compares two.
PART_ROWS = 2048
# Vectors of a part that are compared with all others at a time.
_STRIP = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _stack(vectors: Iterable, dims: int) -> np.ndarray:
    """Rows of equal length, scaled to length 1 in double precision."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return _unit(out / np.abs(out).max(axis=1, keepdims=True)) if len(out) else out


def pivot_count(vectors: int) -> int:
    """How many pivots an index of so many different vectors has."""
    return min(max(4 * math.isqrt(vectors), PIVOTS[0]), PIVOTS[1])


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows of ``sample`` that lie far from each other: each
    next one is the row farthest from those chosen. A large group of near
    copies in the sample gives one pivot, not many."""
    chosen, nearest = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        far = int(nearest.argmin())
        if nearest[far] > 0.95:
            break
        chosen.append(far)
        nearest = np.maximum(nearest, sample @ sample[far])
    return sample[chosen]


def _marks(numbers: np.ndarray, count: int) -> np.ndarray:
    """A row of ``count`` flags for each row of ``numbers``. The product of two
    such rows is how many numbers they share."""
    flags = np.zeros((len(numbers), count), "f4")
    flags[np.arange(len(numbers))[:, None], numbers] = 1
    return flags


def _part_links(rows: pd.DataFrame, pivot: int, both: bool, min_cosine: float, dims: int) -> pd.DataFrame:
    """The links of one list's two parts (or of one part within itself) that
    no list of a lower pivot holds as well: per vector the number of rows it
    is linked to, and one link of each vector to its group's first vector."""
    rows = rows.sort_values(["side", "id"], ignore_index=True)
    ids, copies, vectors = rows["id"].to_numpy(), rows["copies"].to_numpy(), _stack(rows["vector"], dims)
    pivots, prefixes = np.unique(np.stack(rows["pivots"]), return_inverse=True)
    described = _marks(prefixes, len(pivots))
    lower = _marks(prefixes[:, :LISTS], len(pivots))[:, pivots < pivot]
    shared = min(SHARED, prefixes.shape[1])
    found, root = np.zeros(len(ids), "i8"), np.arange(len(ids))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    ones = int((rows["side"] == 0).sum()) if both else len(ids)
    for first in range(0, ones, _STRIP):
        strip, others = slice(first, min(first + _STRIP, ones)), slice(ones if both else first, None)
        near = described[strip] @ described[others].T >= shared
        near &= vectors[strip] @ vectors[others].T >= min_cosine
        near &= lower[strip] @ lower[others].T == 0
        if not both:
            near = np.triu(near, 1)
        for i in np.flatnonzero(near.any(1)).tolist():
            other, i = others.start + np.flatnonzero(near[i]), first + i
            found[i] += copies[other].sum()
            found[other] += copies[i]
            for j in {top(k) for k in np.unique(root[other]).tolist()}:
                root[j] = top(i)
    tied = ids[[top(i) for i in range(len(ids))]]
    return pd.DataFrame({"a": ids, "b": tied, "n": found})[(found > 0)]


def _compare(min_cosine: float, dims: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, one, other = key
        return _part_links(rows, pivot, one != other, min_cosine, dims)
    return run


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The numbers of each vector's ``PREFIX`` nearest pivots, nearest first, as
    seen from ``centre``. Of equally near pivots the lower number comes first."""
    ties = centre @ pivots.T + np.arange(len(pivots)) * 1e-12
    rows, out = max(1, (1 << 22) // len(pivots)), []
    for first in range(0, len(vectors), rows):
        far = ties - vectors[first:first + rows] @ pivots.T
        top = np.argpartition(far, PREFIX, axis=1)[:, :PREFIX] if len(pivots) > PREFIX else np.argsort(far, axis=1)
        out.append(np.take_along_axis(top, np.take_along_axis(far, top, axis=1).argsort(axis=1), axis=1))
    return np.concatenate(out).astype("i2")


def _describe(index, dims: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(pivots=list(nearest_pivots(_stack(batch["vector"], dims), *index.value)))
    return run


def embedding_groups(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                     min_cosine: float = 0.9) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other rows linked directly, at
    a cosine of ``min_cosine`` or more in double precision), ``component_id``
    (the smallest id reachable over links, itself included) and ``kept``
    (whether that is its own id).

    A vector that is null, empty, zero, or holds a null, NaN or infinity
    links with nothing, and so does a row without an id. Equal vectors are one
    class from the start. A shorter vector counts as if zeros followed it.
    The index covers every vector; only the pivots are chosen from a sample,
    ``SAMPLE_ROWS`` rows for each pivot, lowest by a hash of their id. Nearness
    is seen from the sample's mean, so that a direction common to all vectors
    doesn't bring them all into the same lists.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= 1.7976931348623157e308) & ~F.isnan(x))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = materialize(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                          "vector-classes")
    count, dims = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS * pivot_count(count)).select("vector").toPandas()
    sample = _stack(sample["vector"], dims)
    centre = sample.mean(0)
    offsets = sample - centre
    offsets /= np.maximum(np.linalg.norm(offsets, axis=1, keepdims=True), 1e-9)
    index = spark.sparkContext.broadcast((choose_pivots(offsets, pivot_count(count)), centre))
    described = materialize(classes.mapInPandas(
        _describe(index, dims), "vector array<double>, id long, copies long, pivots array<short>"), "pivot-index")
    entries = described.select("*", F.explode(F.slice(F.col("pivots").cast("array<int>"), 1, LISTS)).alias("pivot"))
    # One row per pivot, so at most PIVOTS[1] rows.
    parts = entries.groupBy("pivot").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = entries.join(F.broadcast(parts), "pivot").select(
        "id", "copies", "vector", "pivots", "pivot", own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    dealt = dealt.select("id", "copies", "vector", "pivots", "pivot", F.least("own", "other").alias("one"),
                         F.greatest("own", "other").alias("two"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    links = materialize(dealt.groupBy("pivot", "one", "two").applyInPandas(
        _compare(min_cosine, dims), "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    tied = connected_components(links.select("a", "b"))
    known = classes.join(counts, "id", "left").join(tied, F.col("id") == F.col("node"), "left").select(
        F.col("vector").alias("class_vector"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    usable_id = F.when(F.col("id").isNotNull(), F.col("vector"))
    out = rows.withColumn("vector", usable_id).join(known, F.col("vector") == F.col("class_vector"), "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))
