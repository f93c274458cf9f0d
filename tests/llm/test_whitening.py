"""Whitening against numpy, and its exact parts against plain arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from shoptrail.llm import whitening
from shoptrail.llm.vectors import usable_vectors


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>").repartition(3)


def plain_polynomial(matrix):
    """det(x - A) by the Faddeev-LeVerrier recurrence in fractions."""
    n = len(matrix)
    a = np.array([[Fraction(int(v)) for v in row] for row in matrix], object)
    unit = np.array([[Fraction(int(i == j)) for j in range(n)] for i in range(n)], object)
    m, c = unit * 0, [Fraction(1)]
    for k in range(1, n + 1):
        m = a @ m + unit * c[-1]
        c.append(-np.trace(a @ m) / k)
    return [int(v) for v in reversed(c)]


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    for rows, size in ((20, 7), (3, 6), (9, 1), (5, 2)):  # three rows in six dimensions: no full rank
        x = rng.integers(-10**6, 10**6, (rows, size)).astype(object)
        assert whitening.characteristic_polynomial(spark, x.T @ x) == plain_polynomial(x.T @ x)
    diagonal = np.diag([5, 5, 0, 2]).astype(object)
    assert whitening.characteristic_polynomial(spark, diagonal) == plain_polynomial(diagonal)


def test_roots_with_copies():
    wanted = [9, 4, 4, 4, 1, 0, 0]
    coefficients = [int(v) for v in np.round(np.poly(wanted))[::-1]]
    found = whitening.largest_roots(coefficients, 10)
    assert [(round(float(v), 12), m) for v, m in found] == [(9, 1), (4, 3), (1, 1)]


def test_products_of_large_entries():
    x = np.random.default_rng(2).integers(-2**40, 2**40, (50, 4))
    assert (whitening.exact_products(x) == x.astype(object).T @ x.astype(object)).all()


@pytest.mark.parametrize("copies", [0, 3])
def test_equals_numpy(spark, copies):
    rng = np.random.default_rng(3)
    v = rng.normal(0, 1, (300, 6)) @ rng.normal(0, 1, (6, 6))
    v[:, :copies] = v[:, 3:3 + copies]  # repeated columns leave components without variance
    bad = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0]]
    vectors = usable_vectors(table(spark, [*v.tolist(), *bad]), whitening.LARGEST)
    fit = whitening.fit_whitening(vectors, 5)
    x = np.floor(64 * v) + whitening.SHIFT
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:6 - copies][:5], axes[:, ::-1]
    assert fit.rows == 300 and np.allclose(fit.values, values, rtol=1e-9)
    assert np.allclose(np.abs((fit.components @ axes[:, :len(values)])), np.eye(len(values)), atol=1e-9)
    assert whitening.identity_error(vectors, fit) < 1e-9
    got = {r["id"]: r for r in whitening.whiten(vectors, fit).collect()}
    assert sorted(got) == list(range(300))
    white = np.array([got[i]["whitened"] for i in range(300)])
    assert np.allclose(white, (x - x.mean(0)) @ fit.components.T / np.sqrt(fit.values), atol=1e-9)
    whole, sums = x.astype(int).astype(object), x.astype(int).astype(object).sum(0)
    assert [got[i]["deviation"] for i in range(300)] == ((300 * whole - sums) ** 2).sum(1).tolist()


def test_no_variance(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 4):
        usable = usable_vectors(table(spark, vectors))
        fit = whitening.fit_whitening(usable)
        assert fit.rows == len(vectors) and not len(fit.values) and whitening.identity_error(usable, fit) == 0
