"""Whitening and its solver against numpy."""

import numpy as np
import pytest

from fleetpay.llm import bidiagonal, whitening

VECTORS = "vec_id bigint, embedding array<float>, x string, whitened int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_directions_match_eigenvectors(size):
    matrix = np.random.default_rng(size).normal(size=(size, size))
    values, vectors = bidiagonal.leading_directions(matrix, 4)
    expected, basis = np.linalg.eigh(matrix.T @ matrix)
    assert np.allclose(values, expected[::-1][:4], rtol=1e-10)
    assert np.allclose(np.abs((basis[:, ::-1][:, :4] * vectors).sum(axis=0)), 1.0, atol=1e-10)


def test_equal_and_missing_values():
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(12, 12)))[0]
    spread = np.array([5.0] * 3 + [2.0, 1.0] + [0.0] * 7)
    values, vectors = bidiagonal.leading_directions((rotation * spread) @ rotation.T, 6)
    assert np.allclose(values, [25, 25, 25, 4, 1, 0], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-9)
    assert np.allclose(bidiagonal.leading_directions(np.zeros((3, 3)), 4)[0], 0.0)


def test_whitened_values_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(k, (rng.normal(size=6) * [9, 5, 3, 2, 1, 1]).astype(np.float32).tolist()) for k in range(300)]
    rows += [(1000 + k, rows[0][1]) for k in range(150)]                    # a third are copies
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, []), (2005, [1.0])]
    x = whitening.fixed_point(frame(spark, rows + odd))
    model = whitening.fit(x)
    got = {r["vec_id"]: r for r in whitening.whiten(x, model).collect()}
    assert got.keys() == dict(rows).keys()
    fixed = {k: np.floor(256 * np.array(v, float)).astype(int) for k, v in rows}
    distinct = np.array(sorted({tuple(v) for v in fixed.values()}))
    sums = distinct.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, basis = values[::-1][:4], basis[:, ::-1][:, :4]
    signs = np.sign((basis * model.components).sum(axis=0))
    assert model.n == len(distinct) == 300 and model.identity_error < 1e-10
    assert np.allclose(model.variances, values)
    for k, v in fixed.items():
        assert got[k]["deviation"] == sum((300 * int(a) - int(b)) ** 2 for a, b in zip(v, sums))
        assert np.allclose(got[k]["whitened"], (v - sums / 300) @ basis / np.sqrt(values) * signs, atol=1e-9)


def test_few_vectors(spark):
    for rows, n, whitened in (([], 0, []), ([(1, None)], 0, []), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 1, [[None, None]] * 2),
                              ([(1, [0.0, 0.0]), (2, [1.0, 0.0])], 2, [[1.0, None]] * 2)):
        x = whitening.fixed_point(frame(spark, rows))
        model = whitening.fit(x)
        assert model.n == n
        assert [[v if v is None else round(abs(v), 9) for v in r["whitened"]] for r in whitening.whiten(x, model).collect()] == whitened
