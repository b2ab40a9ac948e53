"""Whitening against numpy."""

import numpy as np
import pytest

from ledgerwise.llm import whitening


def test_whitened_vectors_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    x = rng.integers(-1000, 1000, (300, 6)) * np.array([9, 7, 5, 3, 1, 0])  # the last number never varies
    x[5] = x[4]
    rows = spark.createDataFrame([(i, 7, v.tolist()) for i, v in enumerate(x)], "id long, part int, rows array<long>").repartition(3)
    found, model = whitening.whiten(rows, "rows", 8)
    found = found.orderBy("id").collect()
    assert [(r.id, r.part, r.rows) for r in found] == [(i, 7, v.tolist()) for i, v in enumerate(x)]
    assert (model.rows, model.sums) == (300, x.sum(axis=0).tolist())
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    got = np.array([r.whitened for r in found])
    assert got.shape == want.shape == (300, 5)
    assert np.allclose(abs(got), abs(want)) and np.allclose(model.shares, values[:0:-1] / values.sum())
    assert np.allclose(np.cov(got.T, bias=True), np.eye(5))


def test_vectors_that_cannot_be_whitened(spark):
    def of(*vectors):
        return spark.createDataFrame([(v,) for v in vectors], "v array<double>")

    kept = of(None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0], [1.0, 2.0]).where(whitening.finite("v"))
    assert [r.v for r in kept.collect()] == [[1.0, 2.0]]
    same, model = whitening.whiten(of([1.0, 2.0], [1.0, 2.0]), "v", 8)
    assert [r.whitened for r in same.collect()] == [[], []] and model.rows == 2
    assert whitening.whiten(of().limit(0), "v", 8)[0].count() == 0
    with pytest.raises(ValueError, match="one length"):
        whitening.whiten(of([1.0], [1.0, 2.0]), "v", 8)
