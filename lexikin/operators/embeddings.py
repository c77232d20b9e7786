"""Dense embeddings from a truncated singular value decomposition of the profile matrix.

Uses randomized subspace iteration (Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011). Both factors grow with the vocabulary, with a short ``vector`` for each lexeme or
feature. Only their square Gram matrices, a few dozen columns wide, are collected to the driver.

Features are hash-partitioned into *blocks* with a bounded number of entries. One task computes a
block's feature vectors and immediately multiplies them back into lexeme vectors. These feature
vectors are therefore never shuffled, and a lexeme's vector is shuffled once per block in which it
has entries rather than once per entry.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.session import get_shuffle_partitions
from lexikin.sources.scratch import materialize, release

OVERSAMPLING = 12
MIN_GAIN = 0.02
DECIMALS = 12

# Upper bound on the average entries per block. Features with more entries are not assigned a block.
BLOCK_ENTRIES = 1 << 20

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_RANK_CUTOFF = 1e-10


def embed_profiles(profiles: DataFrame, dimensions: int, seed: int) -> DataFrame:
    """Project the L2-normalized profiles, returning ``lexeme``, ``n_features`` and ``embedding``.

    The components are orthonormal in feature space. Iteration stops once the relative gain in
    captured energy (the sum of squared singular values) is at most ``MIN_GAIN``.
    """
    width = dimensions + OVERSAMPLING
    matrix = profiles.selectExpr("lexeme", "feature", "weight / length AS value")
    random_values = ", ".join(
        f"xxhash64({seed}, {i}, feature) / pow(2, 63)" for i in range(width)
    )
    # Repartition first: entries are far cheaper to shuffle than partially aggregated vectors.
    terms = matrix.repartition("lexeme").selectExpr(
        "*", f"array({random_values}) AS vector"
    )
    lexeme_vectors = _combine(terms, ["lexeme"], width)
    blocked_matrix = _BlockedMatrix(matrix, width)
    energy = 0.0
    while True:
        rotation = _compute_principal_axes(_gram_terms(lexeme_vectors), width)[1]
        basis = materialize(_rotate(lexeme_vectors, rotation))
        release(lexeme_vectors)
        lexeme_vectors, eigenvalues, axes = blocked_matrix.there_and_back(basis)
        release(basis)
        previous_energy = energy
        energy = eigenvalues[:dimensions].sum()
        if energy <= previous_energy * (1 + MIN_GAIN):
            break
    blocked_matrix.release()

    # Truncating toward zero masks summation-order noise and cannot increase an embedding's norm.
    truncate_sql = (
        f"transform(vector, x -> bigint(x * 1e{DECIMALS}) / 1e{DECIMALS}) AS embedding"
    )
    profile_sizes = profiles.groupBy("lexeme").agg(F.count("*").alias("n_features"))
    embeddings = _rotate(lexeme_vectors, axes[:, :dimensions]).join(
        profile_sizes, "lexeme"
    )
    return embeddings.selectExpr("lexeme", "n_features", truncate_sql)


class _BlockedMatrix:
    """Materialized matrix entries grouped by ``block``, which is null for oversized features.

    Such features are few, so map-side aggregation does most of their summing before the shuffle.
    """

    def __init__(self, matrix: DataFrame, width: int):
        self._width = width
        n_blocks = max(ceil(matrix.count() / BLOCK_ENTRIES), 1)
        block_sql = f"if(count > {BLOCK_ENTRIES}, null, pmod(xxhash64(feature), {n_blocks})) AS block"
        feature_index = materialize(
            matrix.groupBy("feature")
            .count()
            .selectExpr(
                "feature", "monotonically_increasing_id() AS feature_no", block_sql
            )
        )
        entries = matrix.join(feature_index, "feature")
        self._packed = materialize(
            entries.filter("block IS NOT NULL")
            .repartition("block", "lexeme")
            .groupBy("block", "lexeme")
            .agg(F.collect_list(F.struct("feature_no", "value")).alias("entries"))
            .select("block", "lexeme", "entries.feature_no", "entries.value")
        )
        has_oversized = not feature_index.filter("block IS NULL").isEmpty()
        self._loose = (
            [materialize(entries.filter("block IS NULL"))] if has_oversized else []
        )
        release(feature_index)

    def there_and_back(
        self, basis: DataFrame
    ) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Compute ``A @ (A.T @ basis)`` for this matrix ``A`` and a materialized lexeme basis.

        Return the materialized product, and the result of ``_compute_principal_axes`` for the
        feature vectors ``A.T @ basis``.
        """
        width = self._width
        n_partitions = get_shuffle_partitions(basis.sparkSession)
        lexeme_blocks = self._packed.groupBy("lexeme").agg(
            F.collect_list("block").alias("blocks")
        )
        block_basis = basis.join(lexeme_blocks, "lexeme").selectExpr(
            "explode(blocks) block", "lexeme", "vector"
        )
        left, right = (
            df.repartition(n_partitions, "block").groupBy("block")
            for df in (self._packed, block_basis)
        )
        schema = "lexeme string, row int, vector array<double>"
        block_products = left.cogroup(right).applyInArrow(
            _make_block_multiplier(width), schema
        )
        partial_sums = _combine(
            block_products.withColumn("value", F.lit(1.0)), ["lexeme", "row"], width
        )
        terms = partial_sums.filter("row IS NULL").selectExpr(
            "lexeme", "1D AS value", "vector"
        )
        gram_terms = partial_sums.filter("row IS NOT NULL").selectExpr(
            "vector", "row", "1D AS value"
        )
        temp_tables = [partial_sums]
        for oversized_entries in self._loose:
            temp_tables.append(
                feature_vectors := _combine(
                    oversized_entries.join(basis, "lexeme"), ["feature"], width
                )
            )
            terms = terms.union(
                oversized_entries.join(feature_vectors, "feature").select(
                    *terms.columns
                )
            )
            gram_terms = gram_terms.union(_gram_terms(feature_vectors))
        product = _combine(terms, ["lexeme"], width)
        eigenvalues, axes = _compute_principal_axes(gram_terms, width)
        release(*temp_tables)
        return product, eigenvalues, axes

    def release(self) -> None:
        release(self._packed, *self._loose)


def _make_block_multiplier(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the UDF that computes a block's partial product per ``lexeme`` and Gram ``row``."""

    def multiply(block: pa.Table, basis: pa.Table) -> pa.Table:
        block = block.sort_by("lexeme")
        basis_rows = pc.index_in(block["lexeme"], basis["lexeme"]).to_numpy()
        lexeme_idx = basis_rows.repeat(
            pc.list_value_length(block["value"]).to_numpy()
        ).astype(np.intp)
        values = pc.list_flatten(block["value"]).to_numpy()
        feature_ids = pc.list_flatten(block["feature_no"]).to_numpy()
        unique_ids, feature_idx = np.unique(feature_ids, return_inverse=True)
        vectors = pc.list_flatten(basis["vector"]).to_numpy().reshape(-1, width)
        projection = np.empty((width, len(unique_ids)))
        result = np.empty((len(basis) + width, width))
        for i, column in enumerate(vectors.T):
            projection[i] = np.bincount(feature_idx, values * column.take(lexeme_idx))
            result[:-width, i] = np.bincount(
                lexeme_idx, values * projection[i].take(feature_idx)
            )
        result[-width:] = projection @ projection.T
        offsets = np.arange(len(result) + 1, dtype=np.int32) * width
        return pa.table(
            {
                "lexeme": pa.chunked_array(
                    [*basis["lexeme"].chunks, pa.nulls(width, pa.string())]
                ),
                "row": pa.array([None] * len(basis) + list(range(width)), pa.int32()),
                "vector": pa.ListArray.from_arrays(offsets, result.ravel()),
            }
        )

    return multiply


def _combine(terms: DataFrame, key_columns: list[str], width: int) -> DataFrame:
    """Sum ``value * vector`` per key and materialize the result."""
    return materialize(_sum_vectors(terms, key_columns, width))


def _sum_vectors(terms: DataFrame, key_columns: list[str], width: int) -> DataFrame:
    sums = ", ".join(f"sum(value * vector[{i}])" for i in range(width))
    return terms.groupBy(*key_columns).agg(F.expr(f"array({sums}) AS vector"))


def _gram_terms(factor: DataFrame) -> DataFrame:
    """Return the terms that, summed by ``row``, give the factor's Gram matrix."""
    return factor.selectExpr("vector", "posexplode(vector) AS (row, value)")


def _compute_principal_axes(
    gram_terms: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a factor's squared singular values and the matrix that orthonormalizes its columns.

    ``gram_terms`` is the output of ``_gram_terms`` for that factor.
    """
    gram = np.zeros((width, width))
    for row, vector in _sum_vectors(gram_terms, ["row"], width).collect():
        gram[row] = vector
    eigenvalues, axes = np.linalg.eigh(gram)
    eigenvalues = eigenvalues[::-1]
    axes = axes[:, ::-1]
    above_cutoff = eigenvalues > _RANK_CUTOFF * eigenvalues[0]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(width)])
    return eigenvalues * above_cutoff, axes * signs * above_cutoff / np.sqrt(
        np.where(above_cutoff, eigenvalues, 1)
    )


def _rotate(factor: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Multiply each ``vector`` by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        rows = (
            vectors.flatten().to_numpy().reshape(len(vectors), rotation.shape[0])
            @ rotation
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * rotation.shape[1]
        return pa.ListArray.from_arrays(offsets, rows.ravel())

    return factor.withColumn("vector", multiply("vector"))
