"""Whitening against numpy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from dinestat.llm.whitening import whiten

ODD = [None, [], [0.5, None, 0.1], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [1.0]]


def whole(vectors: list) -> np.ndarray:
    return np.floor(256 * np.array([v + [0.0] * (6 - len(v)) for v in vectors])).astype("i8")


@pytest.mark.parametrize("scale", [1.0, 1e-3, 3e6])
def test_against_numpy(spark, scale):
    rng = np.random.default_rng(1)
    made = (rng.normal(2, 1, (400, 6)) * [5, 3, 2, 1, .5, .2] * scale).tolist()
    vectors = ODD + made + made[:150]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string")
    got = {r.vec_id: r for r in whiten(frame).collect()}
    usable = [i for i, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    assert sorted(got) == usable
    x = whole([vectors[i] for i in usable])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.astype(object).sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for i, row in zip(usable, x):
        assert got[i].n == n and int(got[i].deviation) == ((n * row.astype(object) - sums) ** 2).sum()
        expected = (row - fit.mean(0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
        assert np.allclose(np.abs(got[i].whitened), np.abs(expected[:len(got[i].whitened)]), atol=1e-7)
        assert np.allclose(got[i].explained, values[::-1][:len(got[i].explained)] / values.sum())
        assert got[i].identity_error < 1e-9
    if scale >= 1:
        assert len(got[usable[0]].whitened) == 4


def test_without_variance_or_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, [], [])] * 2
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    assert [r.whitened for r in whiten(spark.createDataFrame([(1, [])], schema)).collect()] == [[]]
    assert whiten(spark.createDataFrame([], schema)).collect() == []
