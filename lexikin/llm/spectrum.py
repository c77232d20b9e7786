"""Eigendecomposition of a positive semidefinite integer matrix, based on exact arithmetic.

The characteristic polynomial is computed modulo many primes and reconstructed with the Chinese
remainder theorem. All its roots are real, so Descartes' rule of signs counts them exactly and
bisection isolates them. The rank is therefore exact rather than estimated from rounded values, and
the smallest eigenvalue is as precise as the largest. Roots that agree to ``ROOT_BITS`` bits are
treated as one repeated root. Inverse iteration then finds the eigenvectors, at a precision
determined by the gaps between the roots.

The primes and roots are distributed across tasks. Only the bit length of the integers grows with
the number of vectors. Polynomial coefficients are stored in ascending order of degree.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Context, Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise
from math import inf, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from lexikin.llm.sharing import share

# Bits of precision for each root, relative to its distance from the nearest other root or from 0.
ROOT_BITS = 64

# Keeps the product of two residues within a signed 64-bit integer.
_PRIME_LIMIT = 1 << 31

# Each step of inverse iteration gains ROOT_BITS bits of precision.
_INVERSE_ITERATIONS = 3
_GUARD_DIGITS = 25


@dataclass(frozen=True)
class RootInterval:
    """An interval ``(low, high]`` containing ``multiplicity`` roots, with ``n_above`` roots above it."""

    low: Fraction
    high: Fraction
    n_above: int
    multiplicity: int


def eigenpairs(
    spark: SparkSession, matrix: np.ndarray, k: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return the ``k`` largest nonzero eigenvalues, descending, and their unit eigenvectors as rows.

    The eigenvectors of a repeated eigenvalue form a deterministic orthonormal basis of its
    eigenspace. Each vector's largest-magnitude entry is positive.
    """
    roots = isolate_largest_roots(characteristic_polynomial(spark, matrix), k)
    root_counts = [(root, min(root.multiplicity, k - root.n_above)) for root in roots]
    bases = _parallel_map(
        spark, lambda item: null_space(matrix, *item).ravel(), root_counts, "double"
    )
    eigenvalues = [
        root.high for root, n_vectors in root_counts for _ in range(n_vectors)
    ]
    return eigenvalues, np.concatenate([[], *bases]).reshape(
        len(eigenvalues), len(matrix)
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(xI - matrix)``.

    Up to sign they are sums of principal minors, so the diagonal bounds their magnitude.
    """
    primes = _select_crt_primes(2 * prod(1 + entry for entry in matrix.diagonal()))
    residues = _parallel_map(
        spark,
        lambda prime: characteristic_polynomial_mod(matrix, prime),
        primes,
        "long",
    )
    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, residue in zip(primes, residues):
        corrections = (
            (residue.astype(object) - coefficients) * pow(modulus, -1, prime) % prime
        )
        coefficients, modulus = coefficients + modulus * corrections, modulus * prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo a prime by Hessenberg column expansion."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    minors = np.zeros((len(matrix) + 1,) * 2, np.int64)
    minors[0, 0] = 1
    subdiagonal_products = np.zeros(0, np.int64)
    for i in range(len(matrix)):
        subdiagonal_products = np.append(
            subdiagonal_products * hessenberg[i, i - 1] % prime, 1
        )
        weights = subdiagonal_products * hessenberg[: i + 1, i] % prime
        lower_terms = (weights[:, None] * minors[: i + 1] % prime).sum(axis=0)
        minors[i + 1] = (np.roll(minors[i], 1) - lower_terms) % prime
    return minors[-1]


def isolate_largest_roots(polynomial: Sequence[int], k: int) -> list[RootInterval]:
    """Return isolating intervals for a monic polynomial's ``k`` largest positive roots, descending.

    All of its roots must be real and non-negative.
    """
    polynomial = polynomial[next(i for i, value in enumerate(polynomial) if value) :]
    if len(polynomial) == 1:
        return []
    roots = [
        RootInterval(
            Fraction(0),
            Fraction(1 << polynomial[-2].bit_length()),
            0,
            len(polynomial) - 1,
        )
    ]
    while True:
        gaps = [
            inf,
            *(upper.low - lower.high for upper, lower in pairwise(roots)),
            roots[-1].low,
        ]
        refined = []
        for root, adjacent_gaps in zip(roots, pairwise(gaps)):
            is_too_wide = (root.high - root.low) * 2**ROOT_BITS > min(adjacent_gaps)
            refined += (
                _bisect_interval(polynomial, root)
                if is_too_wide and root.n_above < k
                else [root]
            )
        if refined == roots:
            return [root for root in roots if root.n_above < k]
        roots = refined


def null_space(matrix: np.ndarray, root: RootInterval, n_vectors: int) -> np.ndarray:
    """Return orthonormal rows in the null space of ``matrix - root * I``, by shifted inverse iteration."""
    width = root.high - root.low
    shift = root.high + width
    precision = int(matrix.trace() / width).bit_length() // 3 + _GUARD_DIGITS
    initial_vectors = np.random.default_rng(root.n_above).normal(
        size=(n_vectors, len(matrix))
    )
    basis = []
    with localcontext(Context(prec=precision)):
        shift_matrix = np.identity(len(matrix), object) * (
            Decimal(shift.numerator) / shift.denominator
        )
        solve = _build_lu_solver(matrix - shift_matrix)
        for initial_vector in initial_vectors:
            vector = np.array([Decimal(entry) for entry in initial_vector])
            for _ in range(_INVERSE_ITERATIONS):
                vector = solve(vector)
                for basis_vector in basis:
                    vector -= basis_vector * basis_vector.dot(vector)
                vector /= vector.dot(vector).sqrt()
            basis.append(vector if max(vector, key=abs) > 0 else -vector)
    return np.array(basis, float)


def _parallel_map(
    spark: SparkSession, func: Callable, items: Sequence, element_type: str
) -> list:
    """Apply ``func`` to a small list of items on the executors, and return its arrays in order."""
    broadcast = share(spark, (func, items))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_fn, task_args = broadcast.value
        for batch in batches:
            for i in batch["id"].to_pylist():
                yield pa.record_batch({"id": [i], "result": [task_fn(task_args[i])]})

    n_tasks = max(min(len(items), spark.sparkContext.defaultParallelism), 1)
    indices = spark.range(len(items), numPartitions=n_tasks)
    results = indices.mapInArrow(
        map_partition, f"id long, result array<{element_type}>"
    ).toArrow()
    broadcast.destroy()
    return [result.values.to_numpy() for result in results.sort_by("id")["result"]]


def _select_crt_primes(bound: int) -> list[int]:
    """Take the largest primes below ``_PRIME_LIMIT`` until their product exceeds ``bound``."""
    divisors = np.arange(3, isqrt(_PRIME_LIMIT) + 1, 2, np.uint32)
    odd_numbers = range(_PRIME_LIMIT - 1, isqrt(_PRIME_LIMIT), -2)
    prime_iter = (
        n for n in odd_numbers if pow(2, n - 1, n) == 1 and (n % divisors).all()
    )
    primes, product = [], 1
    while product <= bound:
        primes.append(next(prime_iter))
        product *= primes[-1]
    return primes


def _reduce_to_hessenberg(residues: np.ndarray, prime: int) -> np.ndarray:
    """Reduce a matrix in place to upper Hessenberg form modulo a prime.

    Each row operation is paired with its inverse column operation, which preserves similarity.
    """
    for pivot in range(1, len(residues) - 1):
        trailing = slice(pivot + 1, None)
        swap = [pivot, pivot + np.argmax(residues[pivot:, pivot - 1])]
        residues[swap] = residues[swap[::-1]]
        residues[:, swap] = residues[:, swap[::-1]]
        if pivot_value := int(residues[pivot, pivot - 1]):
            factors = (
                residues[trailing, pivot - 1] * pow(pivot_value, -1, prime) % prime
            )
            residues[trailing] = (
                residues[trailing] - np.outer(factors, residues[pivot])
            ) % prime
            column_update = (residues[:, trailing] * factors % prime).sum(axis=1)
            residues[:, pivot] = (residues[:, pivot] + column_update) % prime
    return residues


def _bisect_interval(
    polynomial: Sequence[int], root: RootInterval
) -> list[RootInterval]:
    """Bisect an interval and return the halves that contain a root."""
    midpoint = (root.low + root.high) / 2
    shifted = _taylor_coefficients(polynomial, midpoint)
    if root.multiplicity == 1:
        n_upper = int(next(shifted) * (-1) ** root.n_above < 0)
    else:
        signs = [value > 0 for value in shifted if value]
        n_upper = sum(prev != curr for prev, curr in pairwise(signs)) - root.n_above
    upper = RootInterval(midpoint, root.high, root.n_above, n_upper)
    lower = RootInterval(
        root.low, midpoint, root.n_above + n_upper, root.multiplicity - n_upper
    )
    return [half for half in (upper, lower) if half.multiplicity]


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at a dyadic rational, constant term first."""
    bits = point.denominator.bit_length() - 1
    numerator = point.numerator
    quotient = [value << (bits * i) for i, value in enumerate(reversed(polynomial))]
    while quotient:
        quotient = list(
            accumulate(quotient, lambda acc, value: acc * numerator + value)
        )
        yield quotient.pop()


def _build_lu_solver(lu: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorise a nonsingular ``Decimal`` matrix in place and return a linear solver for it."""
    size = len(lu)
    permutation = np.arange(size)
    for i in range(size):
        swap = [i, i + np.argmax(abs(lu[i:, i]))]
        lu[swap], permutation[swap] = lu[swap[::-1]], permutation[swap[::-1]]
        lu[i + 1 :, i] /= lu[i, i]
        lu[i + 1 :, i + 1 :] -= np.outer(lu[i + 1 :, i], lu[i, i + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[permutation]
        for i in range(size):
            solution[i + 1 :] -= lu[i + 1 :, i] * solution[i]
        for i in reversed(range(size)):
            solution[i] /= lu[i, i]
            solution[:i] -= lu[:i, i] * solution[i]
        return solution

    return solve
