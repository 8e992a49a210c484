"""Top eigenvalues and eigenvectors of a positive semidefinite matrix of arbitrary-precision integers.

The characteristic polynomial is computed exactly, so rank and eigenvalue multiplicities do not depend on a rounding
tolerance, and small eigenvalues are as accurate as large ones. Polynomials are lists of integer coefficients, highest
degree first.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import SparkSession

# Bisection stops once the interval around a root has this relative width.
_ROOT_TOLERANCE = Fraction(1, 2**128)
# Inverse iteration runs at twice the precision of a root, so each step gains about as many digits as the root has.
_DIGITS, _STEPS = 80, 3


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Compute det(t - matrix) modulo several primes in parallel and combine with the Chinese remainder theorem."""
    size = len(matrix)
    # By Maclaurin's inequality, no coefficient exceeds what it would be if all eigenvalues were equal.
    primes = list(
        _generate_primes(
            below=math.isqrt(2**62 // size),
            product=2 * (2 + matrix.trace() // size) ** size,
        )
    )
    matrix_bc = spark.sparkContext.broadcast(matrix)
    residues = spark.sparkContext.parallelize(primes).map(
        lambda prime: _characteristic_polynomial_mod(matrix_bc.value, prime)
    )
    coefficients, modulus = np.zeros(size + 1, object), 1
    for prime, residue in zip(primes, residues.collect()):
        coefficients += modulus * (
            (residue.astype(object) - coefficients) * pow(modulus, -1, prime) % prime
        )
        modulus *= prime
    matrix_bc.destroy()
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def find_largest_roots(polynomial: Sequence[int], count: int) -> list[Fraction]:
    """Return up to ``count`` positive roots of a characteristic polynomial in descending order, with multiplicity.

    Roots are found by bisection. They are all real, so Descartes' rule of signs gives the exact number of roots
    above a point. Once a root is isolated, only the sign of the polynomial is needed.
    """
    polynomial = list(polynomial)
    while polynomial[-1] == 0:
        polynomial.pop()
    trace = -sum(polynomial[1:2])
    roots = []
    intervals = [
        (Fraction(0), Fraction(1 << trace.bit_length()), len(polynomial) - 1, 0)
    ]
    while intervals and len(roots) < count:
        low, high, n_above_low, n_above_high = intervals.pop()
        n_roots = n_above_low - n_above_high
        mid = (low + high) / 2
        if not n_roots or high - low <= low * _ROOT_TOLERANCE:
            roots += [high] * n_roots
            continue
        shifted = _taylor_shift(polynomial, mid)
        if n_roots == 1:
            n_above_mid = (
                n_above_low if next(shifted) * (-1) ** n_above_low > 0 else n_above_high
            )
        else:
            n_above_mid = sum(
                left != right
                for left, right in pairwise(value > 0 for value in shifted if value)
            )
        intervals += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]
    return roots[:count]


def compute_eigenvectors(matrix: np.ndarray, roots: Sequence[Fraction]) -> np.ndarray:
    """Return one unit eigenvector per root, as rows, computed by inverse iteration on ``matrix - root``.

    Each vector is orthogonalized against the previous ones, which yields a basis for a repeated root. The
    largest-magnitude entry of each vector is positive, and the result is deterministic.
    """
    rng = random.Random(0)
    size = len(matrix)
    eigenvectors = []
    with localcontext() as context:
        context.prec = _DIGITS + len(str(matrix.trace() // min(roots, default=1)))
        for root in roots:
            # Perturb the shift slightly so the system stays nonsingular when the root is exact.
            shift = root * (1 + _ROOT_TOLERANCE / 3)
            shifted = matrix * Decimal(1) - np.eye(size, dtype=object) * (
                Decimal(shift.numerator) / shift.denominator
            )
            lu, permutation = _lu_factor(shifted)
            vector = np.array([Decimal(rng.uniform(-1, 1)) for _ in range(size)])
            for _ in range(_STEPS):
                vector = _lu_solve(lu, vector[permutation])
                for previous in eigenvectors:
                    vector -= previous * (previous @ vector)
                vector /= (vector @ vector).sqrt().copy_sign(max(vector, key=abs))
            eigenvectors.append(vector)
    return np.array(eigenvectors, float).reshape(len(roots), size)


def _generate_primes(below: int, product: int) -> Iterator[int]:
    """Yield primes less than ``below`` in descending order until their product exceeds ``product``."""
    divisors = np.arange(2, math.isqrt(below) + 1)
    while product:
        below -= 1
        if (below % divisors).all():
            yield below
            product //= below


def _characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` by recurrence over the Hessenberg form's leading blocks."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    block_polys = np.eye(size + 1, dtype=np.int64)
    subdiagonal_products = np.ones(size, np.int64)
    for k in range(size):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        weights = hessenberg[: k + 1, k] * subdiagonal_products[: k + 1] % prime
        block_polys[k + 1] = (
            np.roll(block_polys[k], 1) - weights @ block_polys[: k + 1]
        ) % prime
    return block_polys[-1, ::-1]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero all entries below the subdiagonal using similarity transforms, which keep the characteristic polynomial."""
    for row in range(1, len(matrix) - 1):
        pivot = row + np.argmax(matrix[row:, row - 1])
        if matrix[pivot, row - 1]:
            matrix[[row, pivot]] = matrix[[pivot, row]]
            matrix[:, [row, pivot]] = matrix[:, [pivot, row]]
            factors = (
                matrix[row + 1 :, row - 1]
                * pow(int(matrix[row, row - 1]), -1, prime)
                % prime
            )
            matrix[row + 1 :] = (
                matrix[row + 1 :] - np.outer(factors, matrix[row])
            ) % prime
            matrix[:, row] = (matrix[:, row] + matrix[:, row + 1 :] @ factors) % prime
    return matrix


def _taylor_shift(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at ``point``, starting with the constant term."""
    coefficients = [
        value * point.denominator**power for power, value in enumerate(polynomial)
    ]
    while coefficients:
        coefficients = list(
            accumulate(coefficients, lambda acc, value: acc * point.numerator + value)
        )
        yield coefficients.pop()


def _lu_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorize in place with partial pivoting. Return L and U packed in one matrix, and the row permutation."""
    permutation = np.arange(len(matrix))
    for row in range(len(matrix) - 1):
        pivot = row + np.argmax(abs(matrix[row:, row]))
        matrix[[row, pivot]], permutation[[row, pivot]] = (
            matrix[[pivot, row]],
            permutation[[pivot, row]],
        )
        matrix[row + 1 :, row] /= matrix[row, row]
        matrix[row + 1 :, row + 1 :] -= np.outer(
            matrix[row + 1 :, row], matrix[row, row + 1 :]
        )
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row + 1 :] -= lu[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= lu[row, row]
        vector[:row] -= lu[:row, row] * vector[row]
    return vector
