"""Exact top-k inner product search over vectors sorted by norm and rotated into their SVD basis.

Two Cauchy-Schwarz bounds prune most of the work (Li et al., "FEXIPRO", 2017). First, a query stops
at the first vector whose norm is too small to beat its k-th best score, and is never sent to shards
with smaller norms. Second, the leading dimensions account for most of an inner product, so a pair
is pruned once its partial sum plus the product of the residual norms falls below the threshold.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.llm.search import (
    CHUNK_ROWS,
    SHARD_ROWS,
    Tile,
    to_matrix,
    deduplicate_by_id,
    two_phase_search,
    shape,
    filter_valid_vectors,
    add_norm_and_direction,
)
from lexikin.operators.ordering import add_row_numbers
from lexikin.sources.scratch import materialize

# Maximum number of evenly spaced shards whose largest norm is embedded in the query plan.
MILESTONES = 1024

_ROUNDING_FACTOR = 1 + 1e-9


class NormIndex:
    """Materialized vector index, sorted by descending norm.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. Zero vectors
    are kept. Vectors with fewer dimensions are zero-padded. Integer vectors get integer scores and
    are ranked by the exact values, but the reported scores are clamped to ±(2^63 - 1).
    """

    def __init__(self, vectors: DataFrame, shard_rows: int = SHARD_ROWS):
        vectors = filter_valid_vectors(vectors)
        n_rows, dimension = shape(vectors)
        self._rotation = _compute_singular_vectors(vectors, dimension)
        rotated = materialize(add_norm_and_direction(vectors, self._rotation))
        ranked = add_row_numbers(rotated, [F.desc("norm"), "vec_id"], "place")
        self._rows = ranked.withColumn("shard", F.expr(f"(place - 1) div {shard_rows}"))
        self._n_shards = -(-n_rows // shard_rows)
        self._stride = self._n_shards // MILESTONES + 1
        boundary_rows = ranked.filter(f"(place - 1) % {self._stride * shard_rows} = 0")
        self._milestones = [row.norm for row in boundary_rows.select("norm").collect()]

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        Every indexed row whose id differs from the query's is a candidate, including duplicates.
        Ties go to the smaller id. Queries are deduplicated by id, keeping the greatest vector. The
        result is empty if there are no queries or no candidates.
        """
        queries = deduplicate_by_id(filter_valid_vectors(queries))
        if dict(queries.dtypes)["embedding"] != dict(self._rows.dtypes)["embedding"]:
            raise ValueError("Queries and index must both hold integers, or neither")
        rotated = add_norm_and_direction(queries, self._rotation)
        first_shard_queries = materialize(rotated.selectExpr("*", "0L AS shard"))
        return two_phase_search(
            self._rows,
            first_shard_queries,
            lambda df: df,
            self._shards_within_reach,
            _scan_by_norm,
            k,
        )

    def _shards_within_reach(self, queries: DataFrame) -> DataFrame:
        boundary_norms = F.from_json(
            F.lit(json.dumps(self._milestones)), "array<double>"
        )
        pruned_norms = F.filter(
            boundary_norms,
            lambda norm: norm * F.col("norm") * _ROUNDING_FACTOR < F.col("floor"),
        )
        shard_limit = (len(self._milestones) - F.size(pruned_norms)).cast(
            "long"
        ) * self._stride
        return (
            queries.withColumn("last", F.least(shard_limit, F.lit(self._n_shards)) - 1)
            .filter("last >= 1")
            .withColumn("shard", F.expr("explode(sequence(1L, last))"))
        )


def _compute_singular_vectors(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Compute the right singular vectors from the Gram matrix.

    They are returned as columns, ordered by descending singular value.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimension, dimension))
        for batch in batches:
            matrix = to_matrix(batch["embedding"], dimension).astype(float)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

    partial_grams = vectors.select("embedding").mapInArrow(
        compute_partial_gram, "cell long, part double"
    )
    cell_sums = (
        partial_grams.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    )
    flat_gram = np.zeros(dimension * dimension)
    flat_gram[cell_sums["cell"].to_numpy()] = cell_sums["total"].to_numpy()
    return (
        np.linalg.eigh(flat_gram.reshape(dimension, dimension))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _scan_by_norm(tile: Tile) -> None:
    norms = tile.candidates.norms
    for start in range(0, len(norms), CHUNK_ROWS):
        active_queries = np.flatnonzero(
            tile.queries.norms * norms[start] * _ROUNDING_FACTOR >= tile.floors
        )
        if not len(active_queries):
            break
        tile.scan(
            active_queries,
            np.arange(start, min(start + CHUNK_ROWS, len(norms))),
            _can_reach_threshold,
        )


def _can_reach_threshold(
    block, cosines, query_tails, candidate_tails, needed
) -> np.ndarray:
    return cosines + query_tails * candidate_tails >= needed
