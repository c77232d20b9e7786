"""PCA whitening of embeddings, using an exact integer scatter matrix.

Values are quantized to integers, whose sums do not depend on row order or partitioning. The
components are therefore deterministic, and no precision is lost when the mean is much larger than
the spread. Each task aggregates its own rows, and only matrix-sized sums are collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.llm.search import to_matrix, shape
from lexikin.llm.sharing import share
from lexikin.llm.spectrum import eigenpairs
from lexikin.llm.texts import to_list_array

# Chosen so that a sum of _SLICE_ROWS products of two _LIMB_BITS-bit integers is exact in float64.
_SLICE_ROWS = 1 << 13
_LIMB_BITS = 20

_GRID_LIMIT = 1 << 62
_DECIMAL_LIMIT = 10**38


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value x to the integer ``floor(steps * x) + offset``."""

    steps: float = 64
    offset: int = 0

    def __post_init__(self):
        if not (self.steps > 0 and abs(self.offset) < _GRID_LIMIT):
            raise ValueError(
                "A grid needs positive steps and an offset of under 62 bits"
            )

    def points(self, vectors: pa.Array, dimension: int) -> np.ndarray:
        """Zero-pad or truncate vectors to ``dimension``, then quantize them to integer rows."""
        return (
            np.floor(to_matrix(vectors, dimension) * self.steps).astype(np.int64)
            + self.offset
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The principal components of ``n`` quantized vectors with per-dimension ``sums``.

    Each row of ``components`` is a unit eigenvector of the population covariance (divisor ``n``).
    ``variances`` holds the eigenvalues in descending order, and ``explained`` the explained
    variance ratios.
    """

    grid: QuantizationGrid
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def offsets(self, vectors: pa.Array) -> np.ndarray:
        """Compute ``n * x - sums`` exactly, in a dtype wide enough for a row's sum of squares."""
        points = self.grid.points(vectors, len(self.sums))
        floor_mean = self.sums // max(self.n, 1)
        remainder = self.sums % max(self.n, 1)
        max_deviation = 1 + max(
            int(points.max()) - floor_mean.min(), floor_mean.max() - int(points.min())
        )
        dtype = (
            np.int64
            if len(floor_mean) * (self.n * max_deviation) ** 2 < 1 << 63
            else object
        )
        return self.n * (
            points.astype(dtype) - floor_mean.astype(dtype)
        ) - remainder.astype(dtype)


def fit_whitening(
    embeddings: DataFrame,
    n_components: int,
    grid: QuantizationGrid = QuantizationGrid(),
    dimension: int | None = None,
) -> WhiteningModel:
    """Fit up to ``n_components`` principal components on all valid ``embedding`` vectors.

    A vector is invalid if it is null or has an element that is null, non-finite or exceeds 62 bits
    when quantized. Duplicate rows are all counted. Vectors are zero-padded or truncated to
    ``dimension``, which defaults to the longest vector's length. Zero-variance directions cannot be
    whitened and are dropped, so empty input or identical vectors yield no components. See
    ``eigenpairs`` for how tied variances are handled.
    """
    vectors = _filter_valid_embeddings(embeddings, grid).select("embedding")
    dimension = dimension or shape(vectors)[1]

    def compute_moment_limbs(batches: Iterator[pa.RecordBatch]) -> dict:
        total = sum(
            _exact_gram_matrix(grid.points(batch[0], dimension)) for batch in batches
        )
        return dict(
            enumerate(_split_into_limbs(total + np.zeros((dimension + 1,) * 2, object)))
        )

    limbs = _sum_over_tasks(vectors, compute_moment_limbs, dimension + 1, np.int64)
    moments = sum(
        limb.astype(object) << (_LIMB_BITS * i) for i, limb in enumerate(limbs)
    )
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues, components = eigenpairs(embeddings.sparkSession, scatter, n_components)
    variances = np.array([value / n**2 for value in eigenvalues], float)
    explained = np.array([value / scatter.trace() for value in eigenvalues], float)
    return WhiteningModel(grid, n, sums, components, variances, explained)


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``whitened`` and ``deviation`` per valid vector, including unseen ones.

    ``whitened`` is the centred, quantized vector projected onto each component, in standard
    deviations. ``deviation`` is exactly n^2 times its squared distance from the mean, or null if it
    exceeds 38 digits. Null and duplicate ids are preserved, and other columns are ignored.
    """
    shared_model = share(embeddings.sparkSession, model)

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = shared_model.value
        projection = local_model.components.T / (
            local_model.n * np.sqrt(local_model.variances)
        )
        for batch in _slice_batches(batches):
            offsets = local_model.offsets(batch["embedding"])
            squared_norms = (offsets * offsets).sum(axis=1).tolist()
            deviations = [
                value if value < _DECIMAL_LIMIT else None for value in squared_norms
            ]
            projected = offsets.astype(float) @ projection
            columns = {
                "vec_id": batch["vec_id"],
                "whitened": to_list_array(
                    projected.ravel(), np.full(len(batch), projected.shape[1])
                ),
                "deviation": pa.array(deviations, pa.decimal128(38, 0)),
            }
            yield pa.record_batch(columns)

    schema = "vec_id long, whitened array<double>, deviation decimal(38, 0)"
    return _filter_valid_embeddings(embeddings, model.grid).mapInArrow(
        whiten_batches, schema
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute error of the covariance against the identity, or 0 if empty."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> dict:
        matrices = (
            _add_intercept_column(to_matrix(batch[0], n_components))
            for batch in batches
        )
        return {
            0: sum(
                (matrix.T @ matrix for matrix in matrices),
                np.zeros((n_components + 1,) * 2),
            )
        }

    (moments,) = _sum_over_tasks(
        whitened.select("whitened"), compute_moments, n_components + 1, np.float64
    )
    if not moments[0, 0]:
        return 0.0
    moments /= moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(abs(covariance - np.identity(n_components)).max(initial=0))


def _filter_valid_embeddings(
    embeddings: DataFrame, grid: QuantizationGrid
) -> DataFrame:
    vectors = embeddings.selectExpr(
        "cast(vec_id AS bigint)", "cast(embedding AS array<double>)"
    )
    return vectors.filter(
        F.forall("embedding", lambda x: F.abs(x) < _GRID_LIMIT / grid.steps)
    )


def _sum_over_tasks(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator], dict],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum, by matrix index, the symmetric matrices each task computes from its batch slices."""

    def emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, matrix in aggregate_partition(_slice_batches(batches)).items():
            upper = np.triu(matrix.astype(dtype)).ravel()
            nonzero = np.flatnonzero(upper)
            yield pa.record_batch(
                {"cell": index * size**2 + nonzero, "value": upper[nonzero]}
            )

    schema = f"cell long, value {'long' if dtype is np.int64 else 'double'}"
    cell_sums = df.mapInArrow(emit_cells, schema).groupBy("cell").sum("value").toArrow()
    flat_indices, values = (column.to_numpy() for column in cell_sums.columns)
    matrices = np.zeros((flat_indices.max(initial=0) // size**2 + 1, size, size), dtype)
    matrices.flat[flat_indices] = values
    return matrices + np.triu(matrices, 1).swapaxes(1, 2)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def _add_intercept_column(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so the Gram matrix also holds the row count and column sums."""
    return np.insert(matrix, 0, 1, axis=1)


def _exact_gram_matrix(points: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of ``points`` with an intercept column, in arbitrary precision."""
    limbs = [
        limb.astype(float) for limb in _split_into_limbs(_add_intercept_column(points))
    ]
    return sum(
        (left.T @ right).astype(np.int64).astype(object) << (_LIMB_BITS * (i + j))
        for (i, left), (j, right) in product(enumerate(limbs), repeat=2)
    )


def _split_into_limbs(integers: np.ndarray) -> Iterator[np.ndarray]:
    """Yield base-2^_LIMB_BITS limbs, least significant first, each with its integer's sign."""
    signs = np.sign(integers)
    remaining = abs(integers)
    while remaining.any():
        yield signs * (remaining & ((1 << _LIMB_BITS) - 1))
        remaining = remaining >> _LIMB_BITS
