"""Eigenvalues and eigenvectors of integer matrices, to any wanted precision.

For symmetric matrices without negative eigenvalues, such as scatter matrices.
The characteristic polynomial is exact, so equal eigenvalues are told apart
from close ones, and a large ratio of eigenvalues costs no precision.
"""

from __future__ import annotations

import decimal
from itertools import accumulate

import numpy as np

#: Bits of relative precision of the eigenvalues, and digits of all other steps.
ROOT_BITS = 100
DIGITS = 80


def large_primes(bits: int) -> list[int]:
    """Primes below 2**31, from the largest, whose product has so many bits."""
    sieve = np.ones(1 << 16, bool)
    sieve[:2] = False
    for i in range(2, 1 << 8):
        if sieve[i]:
            sieve[i * i :: i] = False
    small, found, size, candidate = np.flatnonzero(sieve), [], 0.0, (1 << 31) - 1
    while size <= bits:
        if (candidate % small).all():
            found.append(candidate)
            size += np.log2(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Characteristic polynomial of an integer matrix modulo a prime below
    2**31, highest power first, by reduction to Hessenberg form."""
    a = (matrix % p).astype(np.int64)
    d = len(a)
    for k in range(d - 2):
        rows = np.flatnonzero(a[k + 1 :, k]) + k + 1
        if not len(rows):
            continue
        swap = [rows[0], k + 1]
        a[swap[::-1]] = a[swap]
        a[:, swap[::-1]] = a[:, swap]
        factors = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2 :] = (a[k + 2 :] - factors[:, None] * a[k + 1]) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2 :] * factors % p).sum(axis=1)) % p
    # leading[k]: polynomial of the upper left k rows and columns, lowest power first.
    leading = np.zeros((d + 1, d + 2), np.int64)
    leading[0, 0] = 1
    for k in range(d):
        below, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * below % p
            below = below * int(a[i, i - 1]) % p if i else 0
        taken = (weights[:, None] * leading[: k + 1] % p).sum(axis=0)
        leading[k + 1] = (np.roll(leading[k], 1) - taken) % p
    return leading[d, d::-1].tolist()


def coefficient_bits(matrix: np.ndarray) -> int:
    """Bits that hold every coefficient of the characteristic polynomial and
    its sign: the sum of k-fold products of eigenvalues is largest if all are
    equal."""
    d = len(matrix)
    return d * (int(np.trace(matrix)) // d + 2).bit_length() + 2


def combine_residues(primes: list[int], residues: list[list[int]]) -> list[int]:
    """The numbers, of either sign, with these residues (Chinese remainders)."""
    product = 1
    for p in primes:
        product *= p
    total = [0] * len(residues[0])
    for p, found in zip(primes, residues):
        others = product // p
        weight = others * pow(others, -1, p)
        total = [t + weight * r for t, r in zip(total, found)]
    total = [t % product for t in total]
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are larger than ``x`` > 0, repeated ones counted as
    often.  With real roots only, that is the number of sign changes of the
    polynomial shifted by ``x``."""
    scaled, power = [], 1
    for c in reversed(polynomial):
        scaled.append(c * power)
        power *= x
    rest, signs = scaled[::-1], []
    while rest:
        rest = list(accumulate(rest))
        if last := rest.pop():
            signs.append(last > 0)
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[decimal.Decimal, int]]:
    """The largest positive roots with their multiplicity, in falling order,
    until ``count`` roots are found.  All roots must be real and none negative."""
    while polynomial[-1] == 0 and len(polynomial) > 1:
        polynomial = polynomial[:-1]
    if len(polynomial) == 1:
        return []
    # In units of 2**-shift, so that whole numbers are precise enough.
    shift = 2 * ROOT_BITS
    scaled = [c << shift * i for i, c in enumerate(polynomial)]
    found, taken = [], 0
    # Intervals (low, high] with their number of roots; the highest comes last.
    open_intervals = [(0, -scaled[1] + 1, len(polynomial) - 1)]
    while open_intervals and taken < count:
        low, high, roots = open_intervals.pop()
        middle = (low + high) // 2
        if high - low <= max(1, high >> ROOT_BITS):
            with decimal.localcontext(prec=DIGITS):
                found.append((decimal.Decimal(low + high) / (2 << shift), roots))
            taken += roots
            continue
        if roots == 1:
            # Alone in its interval: the sign in the middle says on which side it is.
            sign = _sign(scaled, middle)
            upper = int(sign != 0 and sign != _sign(scaled, high))
        else:
            upper = roots_above(scaled, middle) - roots_above(scaled, high)
        if roots - upper:
            open_intervals.append((low, middle, roots - upper))
        if upper:
            open_intervals.append((middle, high, upper))
    return found


def _sign(polynomial: list[int], x: int) -> int:
    value = 0
    for c in polynomial:
        value = value * x + c
    return (value > 0) - (value < 0)


def eigenvectors(matrix: np.ndarray, root: decimal.Decimal, count: int) -> np.ndarray:
    """``count`` orthogonal unit vectors of the null space of ``matrix - root``,
    one per row, by inverse iteration."""
    d = len(matrix)
    with decimal.localcontext(prec=DIGITS):
        a = np.array([[decimal.Decimal(int(x)) for x in row] for row in matrix], object)
        a[range(d), range(d)] -= root
        tiny = root.scaleb(5 - DIGITS)
        start = np.random.default_rng(d).integers(1, 1000, (d, count))
        vectors = np.array([[decimal.Decimal(int(x)) for x in row] for row in start], object)
        order = np.arange(d)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1 :, k] /= a[k, k]
            a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
        for _ in range(4):
            vectors = vectors[order]
            for k in range(d):
                vectors[k] -= a[k, :k] @ vectors[:k] if k else 0
            for k in range(d - 1, -1, -1):
                vectors[k] = (vectors[k] - (a[k, k + 1 :] @ vectors[k + 1 :] if k < d - 1 else 0)) / a[k, k]
            for j in range(count):
                for i in range(j):
                    vectors[:, j] -= (vectors[:, i] @ vectors[:, j]) * vectors[:, i]
                vectors[:, j] /= (vectors[:, j] @ vectors[:, j]).sqrt()
        return vectors.T.astype(float)
