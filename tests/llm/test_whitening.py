"""Whitening against a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstream.llm.whitening import below, leading_components, tridiagonal, whiten


@pytest.mark.parametrize("spectrum", [
    [9, 7, 5, 3, 2, 1, 0.5, 0.25], [4, 4, 4, 1, 1, 1e-3, 1e-3, 1e-6], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0, 0, 0, 0], [2] * 8, [0] * 8, [5]])
def test_components_of_a_known_spectrum(spectrum):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = axes @ np.diag(spectrum) @ axes.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, 6)
    expected = sorted((v for v in spectrum if v > 0), reverse=True)[:6]
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13)


def test_counts_of_eigenvalues():
    matrix = np.random.default_rng(2).normal(size=(40, 40))
    matrix = matrix + matrix.T
    true, bands = np.linalg.eigvalsh(matrix), tridiagonal(matrix)
    for shift in [*(true[1:] + true[:-1]) / 2, -100.0, 100.0]:
        assert below(*bands, shift) == (true < shift).sum()


def test_rows_with_gaps_and_copies(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0.1]]
    # made-up rows: a third repeat one vector, and some are null, empty, short or not finite
    rows = [(k, v, "kept") for k, v in enumerate(vectors + [vectors[0]] * 150)]
    rows += [(900, None, ""), (901, [], ""), (902, [1.0] * 5, ""), (903, [None] + [1.0] * 5, ""), (904, [float("nan")] * 6, ""), (905, [float("-inf")] * 6, "")]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").withColumn("n", F.lit("replaced")).repartition(7), components=4).collect()
    x = {r[0]: np.floor(np.array(r[1]) * 64).astype(int) + 1_000_000 for r in rows[:450]}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    centred = fit - fit.mean(axis=0)
    covariance = centred.T @ centred / len(fit)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert sorted(r.vec_id for r in found) == list(range(450))
    white, true = np.array([r.whitened for r in found]), np.array([(x[r.vec_id] - fit.mean(axis=0)) @ axes / np.sqrt(values) for r in found])
    assert np.allclose(white * np.sign(white[0] * true[0]), true, atol=1e-9)
    assert np.allclose(found[0].explained, values / np.trace(covariance), rtol=1e-12)
    assert found[0].identity_error < 1e-12
    for r in found:
        assert r.x == "kept" and r.n == len(fit) and r.deviation == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0), strict=True))


def test_few_or_equal_or_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, [], [], 0.0)] * 3
    huge = whiten(spark.createDataFrame([(1, [1e300, 2.0]), (2, [-1e300, 2.0]), (3, [0.0, 2.0])], schema)).orderBy("vec_id").collect()
    assert [r.deviation for r in huge] == [None, None, 0] and huge[0].identity_error < 1e-12
    assert np.allclose(np.abs([r.whitened[0] for r in huge]), [1.5 ** 0.5, 1.5 ** 0.5, 0])
