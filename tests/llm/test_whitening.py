"""Whitening against sums and eigenvectors in plain Python and NumPy."""

import math

import numpy as np
import pytest

from parcel_energy.llm.whitening import cross_products, whiten


@pytest.mark.parametrize("top", [1, 2, 5000, 1 << 40])
def test_bits_give_the_exact_products(top):
    x = np.random.default_rng(3).integers(0, top, (130, 5))
    exact = x.astype(object)
    assert (cross_products(x) == exact.T @ exact).all()


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, steps string").repartition(4)


def test_equals_numpy(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 0.1 + 0.3).astype(np.float32)
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0] * 11, [], [0.5] * 3]
    rows = whiten(spark, table(spark, [*good, *good[:5], *odd]), "vec_id", "embedding").collect()
    x = np.floor(1024 * np.vstack([good, good[:5]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert len(rows) == 8 * n and {r.n for r in rows} == {n}
    projected = (x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    got = np.zeros((n, 8))
    for r in rows:
        got[r.id, r.component - 1] = r.whitened
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.id], sums))
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-8
    for c in range(8):
        assert min(np.abs(got[:, c] - projected[:, c]).max(), np.abs(got[:, c] + projected[:, c]).max()) < 1e-6


def test_without_variance(spark):
    for vectors in ([], [None], [[]], [[0.5, 1.0]] * 4):
        assert whiten(spark, table(spark, vectors), "vec_id", "embedding").count() == 0
    line = whiten(spark, table(spark, [[0.0, 1.0], [0.5, 1.0], [1.0, 1.0]]), "vec_id", "embedding").collect()
    assert len(line) == 3 and {r.component for r in line} == {1} and {round(r.explained, 9) for r in line} == {1.0}
