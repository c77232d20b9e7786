"""Tests for whitening against exact-arithmetic references and a numerical eigensolver."""

from fractions import Fraction
from functools import reduce
from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pytest

from lexikin.llm import queries, spectrum
from lexikin.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import embeddings, read_table_rows


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the coefficients with Faddeev-LeVerrier, which needs no modular arithmetic."""
    coefficients, adjugate = [1], matrix * 0
    for k in range(1, len(matrix) + 1):
        adjugate = matrix @ adjugate + coefficients[0] * np.identity(
            len(matrix), object
        )
        coefficients.insert(0, -(matrix @ adjugate).trace() // k)
    return coefficients


def exact_centered_vectors(vectors, grid: QuantizationGrid) -> np.ndarray:
    points = np.array(
        [[floor(grid.steps * c) + grid.offset for c in v] for v in vectors], object
    )
    return len(points) * points - points.sum(axis=0)


def fit_and_whiten(spark, vectors, n_components: int, grid: QuantizationGrid):
    df = embeddings(spark, list(enumerate(vectors)), pa.float64()).repartition(3)
    model = fit_whitening(df, n_components, grid)
    whitened = whiten(df, model)
    return (
        model,
        sorted(whitened.collect()),
        identity_error(whitened, len(model.variances)),
    )


@pytest.mark.parametrize("density", [1, 0.2])
def test_characteristic_polynomial_is_exact(spark, density):
    rng = np.random.default_rng(1)
    rows = (
        rng.integers(-(2**62), 2**62, (7, 9)) * (rng.random((7, 9)) < density)
    ).astype(object)
    matrix = rows.T @ rows
    assert spectrum.characteristic_polynomial(
        spark, matrix
    ) == reference_characteristic_polynomial(matrix)


def test_isolates_close_roots_with_multiplicities():
    true_roots = [2**200 + 1, 2**200, 2**200, 2**200 - 1, 7, 7, 7, 1, 0, 0]
    factors = [np.array([-root, 1], object) for root in true_roots]
    roots = spectrum.isolate_largest_roots(list(reduce(np.convolve, factors)), 20)
    assert [(root.n_above, root.multiplicity) for root in roots] == [
        (true_roots.index(value), true_roots.count(value))
        for value in dict.fromkeys(true_roots)
        if value
    ]
    for root, gap in zip(roots, [1, 1, 1, 6, 1]):
        assert (
            root.high - Fraction(gap, 2**64)
            <= root.low
            < true_roots[root.n_above]
            <= root.high
        )
    assert (
        len(spectrum.isolate_largest_roots(list(reduce(np.convolve, factors)), 2)) == 2
    )


def test_resolves_eigenpairs_indistinguishable_in_double_precision(spark):
    axes = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)
    true_values = [10**60, 10**18 + 1, 10**18]
    values, vectors = spectrum.eigenpairs(
        spark, axes.T @ np.diag(true_values) @ axes, 3
    )
    assert all(
        abs(value / 9 - expected) <= expected / 2**63
        for value, expected in zip(values, true_values)
    )
    assert abs(vectors @ axes.T.astype(float) / 3) == pytest.approx(
        np.identity(3), abs=1e-15
    )


def test_query_matches_numerical_eigensolver(spark, small_dir):
    ids, vectors = zip(
        *sorted(read_table_rows(small_dir, "embeddings", "vec_id", "embedding"))
    )
    offsets = exact_centered_vectors(vectors, queries.WHITENING_GRID)
    centered = offsets.astype(float) / len(ids)
    values, axes = (
        part[..., ::-1] for part in np.linalg.eigh(centered.T @ centered / len(ids))
    )
    expected = centered @ axes[:, :32] / np.sqrt(values[:32])

    result = queries.whitened_embeddings(spark, small_dir).toPandas()
    actual = result.pivot(index="vec_id", columns="component")
    assert list(actual.index) == list(ids) and list(actual.n.columns) == list(
        range(1, 33)
    )
    signs = np.sign((actual.whitened.to_numpy() * expected).sum(axis=0))
    assert np.allclose(actual.whitened * signs, expected, atol=1e-9)
    assert np.allclose(actual.explained, values[:32] / values.sum(), rtol=1e-12, atol=0)
    assert result.groupby("vec_id").deviation.max().tolist() == list(
        (offsets**2).sum(axis=1)
    )
    assert set(result.n) == {len(ids)} and result.identity_error.nunique() == 1
    assert result.identity_error[0] < 1e-12


def test_preserves_precision_with_large_means_and_unequal_scales(spark):
    rng = np.random.default_rng(2)
    grid = QuantizationGrid(steps=1, offset=2**61)
    vectors = (
        rng.normal(size=(9000, 4)) * [1e14, 1e7, 3, 1e3] + [0, 5e17, 1e15, 0]
    ).tolist()
    model, rows, error = fit_and_whiten(spark, vectors, 4, grid)
    assert [row.deviation for row in rows] == list(
        (exact_centered_vectors(vectors, grid) ** 2).sum(axis=1)
    )
    assert (
        model.variances == pytest.approx([1e28, 1e14, 1e6, 9], rel=0.1)
        and error < 1e-12
    )


def test_tied_components_are_orthonormal_and_zero_variance_components_are_dropped(
    spark,
):
    model, rows, error = fit_and_whiten(
        spark, np.identity(6).tolist() * 2, 32, QuantizationGrid()
    )
    assert model.explained == pytest.approx([0.2] * 5) and error < 1e-12
    assert model.components @ model.components.T == pytest.approx(
        np.identity(5), abs=1e-15
    )
    assert rows[0].whitened == rows[6].whitened


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [3.0]), (None, [-0.5, 7.0]), (4, [])]
    invalid_vectors = [
        None,
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf],
        [1e30, 0.0, 0.0],
    ]
    vectors = embeddings(
        spark, valid_rows + [(9, vector) for vector in invalid_vectors]
    )
    actual = whiten(vectors, fit_whitening(vectors, 1)).collect()
    offsets = exact_centered_vectors(
        [[*vector, 0, 0][:2] for _, vector in valid_rows], QuantizationGrid()
    )
    assert [row.vec_id for row in actual] == [1, 1, None, 4]
    assert [row.deviation for row in actual] == list((offsets**2).sum(axis=1))
    assert np.var([row.whitened for row in actual]) == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3], ids=len)
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    embeddings(spark, list(enumerate(vectors))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_identity_error_detects_mismatched_model(spark):
    model = fit_whitening(embeddings(spark, [(1, [-1.0]), (2, [1.0])]), 1)
    unseen_df = embeddings(spark, [(1, [5.0]), (2, [9.0])])
    assert identity_error(whiten(unseen_df, model), 1) == pytest.approx(3)
