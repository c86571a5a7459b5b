"""Whitened vectors against NumPy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewpulse.llm import whitening

SCHEMA = "vec_id long, v array<double>, component string"


def _fit(df, **more):
    rows = df.filter(whitening.usable(F.col("v")))
    return rows, whitening.fit_whitening(rows, "v", **more)


def test_rotation_gives_eigenvalues_and_eigenvectors():
    rng = np.random.default_rng(3)
    for n, d in ((200, 1), (200, 7), (9, 12), (500, 32)):
        x = rng.normal(size=(n, d)) * np.logspace(0, 3, d)
        scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape[1] == min(d, n - 1) and np.allclose(factor @ factor.T, scatter)
        columns = whitening.rotated(factor)
        assert np.allclose(columns @ columns.T, scatter)
        found = np.sort((columns**2).sum(axis=0))[::-1]
        assert np.allclose(found, np.linalg.eigvalsh(scatter)[::-1][: len(found)], rtol=1e-9, atol=1e-12 * found[0])


def test_far_from_zero(spark):
    rng = np.random.default_rng(8)
    x = np.rint(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 20).astype(int) + 10**6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    df = spark.createDataFrame([*rows, (7, x[7].tolist(), "copy")], SCHEMA.replace("double", "long")).repartition(4)
    x = np.vstack([x, x[7]])
    _, model = _fit(df, components=3)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = whitening.whitened(whitening.deviations(df, "v", model), "v", model, "w").collect()
    assert len(found) == 301 and model.count == 301
    for row in found:
        assert np.allclose(np.abs(row.w), np.abs(want[row.vec_id]), atol=1e-9)
        assert row.deviation == sum((301 * int(c) - int(s)) ** 2 for c, s in zip(x[row.vec_id], x.sum(axis=0)))
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    assert whitening.identity_error(df, "v", model) < 1e-9
    parts = whitening.whitened_components(df, "v", model)
    assert parts.columns == ["vec_id", "component", "whitened", "explained"] and parts.count() == 903


def test_distances_beyond_a_long(spark):
    df = spark.createDataFrame([(1, [0], ""), (2, [1 << 40], ""), (3, [3], "")], SCHEMA.replace("double", "long"))
    _, model = _fit(df)
    assert {r.deviation for r in whitening.deviations(df, "v", model).collect()} == {None}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]]])
def test_without_variance_there_are_no_components(spark, vectors):
    odd = [(9, [1.0, None], ""), (9, [float("nan"), 1.0], ""), (9, [1.0, float("inf")], ""), (None, None, None)]
    df = spark.createDataFrame([*((i, v, None) for i, v in enumerate(vectors)), *odd], SCHEMA)
    rows, model = _fit(df)
    assert model.count == sum(v is not None for v in vectors) and len(model.components) == 0
    assert whitening.whitened_components(rows, "v", model).count() == 0
    assert whitening.identity_error(rows, "v", model) == 0
