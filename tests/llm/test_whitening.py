"""Whitening against exact sums and a numerical eigensolver."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from featurekit.llm import exact_eigen, whitening


def whitened_rows(spark, rows):
    table = spark.createDataFrame([(*r, 1.5) for r in rows], "vec_id long, embedding array<float>, x double")
    return whitening.whiten(table)


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    vectors = (rng.normal(0, [3, 1, 0.5, 1, 0, 2], (80, 6)) @ rng.normal(0, 1, (6, 6))).astype(np.float32)
    vectors[:, 5] = vectors[:, 0]  # a repeated dimension
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [math.nan] * 6), (102, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (103, [math.inf] * 6)]
    odd += [(104, []), (105, [1.0, 2.0]), (106, [1e30] * 6)]
    return rows + odd + [rows[3], rows[3], (3, rows[4][1])]


def test_whitened_vectors_equal_an_eigensolver(spark):
    kept = [(i, v) for i, v in made_up_vectors() if i < 100]
    steps = [tuple(math.floor(64 * c) for c in v) for _, v in kept]
    fit = np.array(sorted(set(steps)), object)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.astype(float).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    found = sorted(whitened_rows(spark, made_up_vectors()).collect(), key=lambda r: (r.vec_id, r.deviation))
    rank = len(found[0].whitened)
    # Six dimensions, of which two are equal.
    assert rank == 5 and len(found) == len(kept)
    expected = sorted(
        (i, int(((n * np.array(x, object) - sums) ** 2).sum()), x) for (i, _), x in zip(kept, steps)
    )
    assert [(r.vec_id, int(r.deviation), r.n) for r in found] == [(i, d, n) for i, d, _ in expected]
    centred = np.array([x for *_, x in expected], float) - (sums / n).astype(float)
    plain = centred @ axes[:, ::-1][:, :rank] / values[::-1][:rank] ** 0.5
    np.testing.assert_allclose(np.abs([r.whitened for r in found]), np.abs(plain), atol=1e-9)
    np.testing.assert_allclose(found[0].explained, values[::-1][:rank] / values.sum(), rtol=1e-9)
    assert found[0].identity_error < 1e-9


def test_equal_variances_and_very_large_entries(spark):
    # Two axes of exactly the same variance, and sums beyond 64 bits.
    big = float(1 << 50)
    corners = [(i, [a, b, 0.0]) for i, (a, b) in enumerate([(big, 0.0), (-big, 0.0), (0.0, big), (0.0, -big)])]
    found = whitened_rows(spark, corners).collect()
    assert np.allclose(found[0].explained, [0.5, 0.5]) and found[0].identity_error < 1e-12
    assert {int(r.deviation) for r in found} == {(4 * 64 * (1 << 50)) ** 2}


@pytest.mark.parametrize("rows, count", [([], 0), ([(1, None)], 0), ([(1, [2.0]), (2, [2.0])], 2)])
def test_no_variance_no_components(spark, rows, count):
    found = whitened_rows(spark, rows).collect()
    assert len(found) == count and all(r.whitened == [] and r.deviation == 0 for r in found)


def test_polynomial_is_exact():
    matrix = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]], object)
    primes = exact_eigen.large_primes(exact_eigen.coefficient_bits(matrix))
    images = [exact_eigen.polynomial_modulo(matrix, p) for p in primes]
    # (x - 1) (x - 3)^2 x
    polynomial = exact_eigen.combine_residues(primes, images)
    assert polynomial == [1, -7, 15, -9, 0]
    roots = defaultdict(int)
    for root, times in exact_eigen.largest_roots(polynomial, 4):
        roots[round(root, 20)] += times
    assert roots == {3: 2, 1: 1}
