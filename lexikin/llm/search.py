"""Shared building blocks for exact and approximate inner product search.

An index is a materialized table of vectors split into shards of bounded size. Each shard's queries
are partitioned into bands of bounded size. A (shard, band) pair is a tile, processed by one UDF
call. Neither side is broadcast, and a shard probed by many queries is scanned by many tasks.

Alongside its components, each vector has a ``direction``: the rotated unit vector. A tile
accumulates cosines over column blocks of the directions, and prunes a pair as soon as a test says
it will not reach the query's k-th best score. Remaining pairs are scored on the original components.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lexikin.llm.texts import to_list_array, run_starts, segment_positions
from lexikin.operators.ordering import top_k_per_group
from lexikin.session import get_shuffle_partitions
from lexikin.sources.scratch import materialize

SHARD_ROWS = 8192
BAND_QUERIES = 512
TILES_PER_TASK = 16
CHUNK_ROWS = 256
COLUMN_BLOCKS = 4

# Pruning test that returns a mask of the pairs to keep after a block. Takes the block index, the
# partial cosines, the norms of both directions' remaining columns, and the cosine thresholds.
Test = Callable[[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_MAX_GATHER_ELEMENTS = 1 << 17
_LONG_MAX = np.iinfo(np.int64).max


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and a long or double ``embedding``, dropping null or non-finite rows."""
    is_integral = isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
    embedding = F.col("embedding").cast(
        "array<long>" if is_integral else "array<double>"
    )
    return df.select(F.col("vec_id").cast("long"), embedding).filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )


def shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension, which is at least 1."""
    return tuple(
        vectors.selectExpr("count(*)", "greatest(max(size(embedding)), 1)").first()
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, keeping the lexicographically largest embedding."""
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating rows to ``dimension``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.asarray(pc.list_flatten(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]


def add_norm_and_direction(
    vectors: DataFrame,
    rotation: np.ndarray,
    extra_columns_fn: Callable[[np.ndarray], dict] = lambda matrix: {},
    extra_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Add each vector's ``norm``, rotated ``direction`` and any extra embedding-derived columns."""

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4 * CHUNK_ROWS):
                chunk = batch.slice(start, 4 * CHUNK_ROWS)
                matrix = to_matrix(chunk["embedding"], len(rotation)).astype(float)
                norms = np.linalg.norm(matrix, axis=1)
                directions = (
                    matrix @ rotation / np.where(norms, norms, 1)[:, None]
                ).astype("f4")
                direction = to_list_array(
                    directions.ravel(), np.full(len(matrix), len(rotation))
                )
                new_columns = {
                    "norm": norms,
                    "direction": direction,
                    **extra_columns_fn(matrix),
                }
                yield pa.record_batch(
                    dict(zip(chunk.column_names, chunk.columns)) | new_columns
                )

    input_fields = [f"{name} {dtype}" for name, dtype in vectors.dtypes]
    fields = [*input_fields, "norm double", "direction array<float>", *extra_fields]
    return vectors.mapInArrow(add_columns, ", ".join(fields))


def column_block_ends(dimension: int) -> np.ndarray:
    """Return the exclusive end offset of each column block."""
    return np.unique(-(-dimension * np.arange(1, COLUMN_BLOCKS + 1) // COLUMN_BLOCKS))


class TileVectors:
    """A tile's queries or candidates, with their directions split into column blocks."""

    def __init__(self, rows: pa.Table, dimension: int):
        directions = to_matrix(rows["direction"], dimension)
        ends = column_block_ends(dimension)
        self.rows = rows
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.vectors = to_matrix(rows["embedding"], dimension)
        self.blocks = [
            block.copy() for block in np.split(directions, ends[:-1], axis=1)
        ]
        self.tails = [np.linalg.norm(directions[:, end:], axis=1) for end in ends]


class Tile:
    """A band of queries paired with a shard, tracking each query's running top ``k``."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int):
        dimension = len(queries["direction"][0])
        self.queries = TileVectors(queries, dimension)
        self.candidates = TileVectors(candidates, dimension)
        self._k = k
        self.floors = queries["floor"].fill_null(-np.inf).to_numpy().copy()
        # Upper bound on the float32 rounding error of a cosine.
        self._rounding = 4 * np.finfo(np.float32).eps * (dimension + 8)
        self._best = (
            np.zeros(0, int),
            np.zeros(0, int),
            np.zeros(0, self.queries.vectors.dtype),
        )

    def scan(
        self, query_idx: np.ndarray, cand_idx: np.ndarray, should_keep: Test
    ) -> None:
        """Compare the queries and candidates at the given row indices, and update the top ``k``."""
        queries = self.queries
        candidates = self.candidates
        norm_products = np.outer(
            queries.norms[query_idx], candidates.norms[cand_idx]
        ).clip(min=1e-150)
        thresholds = self.floors[query_idx, None] / norm_products - self._rounding
        cosines = queries.blocks[0][query_idx] @ candidates.blocks[0][cand_idx].T
        keep = should_keep(
            0,
            cosines,
            queries.tails[0][query_idx, None],
            candidates.tails[0][cand_idx],
            thresholds,
        )
        keep &= queries.ids[query_idx, None] != candidates.ids[cand_idx]
        left, right = np.nonzero(keep)
        left = query_idx[left]
        right = cand_idx[right]
        cosines = cosines[keep]
        thresholds = thresholds[keep]
        for i in range(1, len(queries.blocks)):
            cosines += _products(queries.blocks[i], candidates.blocks[i], left, right)
            tail_norms = queries.tails[i][left], candidates.tails[i][right]
            keep = np.flatnonzero(should_keep(i, cosines, *tail_norms, thresholds))
            left = left[keep]
            right = right[keep]
            cosines = cosines[keep]
            thresholds = thresholds[keep]
        if len(left):
            self._offer(left, candidates.ids[right], self._exact_scores(left, right))

    def result(self) -> pa.Table:
        """Return ``query_id``, ``vec_id`` and ``score`` for the top pairs.

        Integer scores saturate at the long range. ``beyond`` then sorts in exact score order.
        """
        query_idx, ids, scores = self._best
        overflow_keys = [None] * len(ids)
        if scores.dtype == object:
            overflow_keys = [
                f"{s + 2**191:048x}" if abs(s) >= _LONG_MAX else None for s in scores
            ]
            scores = scores.clip(-_LONG_MAX, _LONG_MAX).astype(np.int64)
        columns = {
            "query_id": self.queries.ids[query_idx],
            "vec_id": ids,
            "score": scores,
        }
        return pa.table(columns | {"beyond": pa.array(overflow_keys, pa.string())})

    def _exact_scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        queries = self.queries
        candidates = self.candidates
        scores = _products(queries.vectors, candidates.vectors, left, right)
        may_overflow = queries.norms[left] * candidates.norms[right] > _LONG_MAX / 2
        if scores.dtype.kind == "i" and may_overflow.any():
            scores = scores.astype(object)
            for i in np.flatnonzero(may_overflow):
                scores[i] = (
                    queries.vectors[left[i]].astype(object)
                    @ candidates.vectors[right[i]]
                )
        return scores

    def _offer(self, *pairs: np.ndarray) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(self._best, pairs))
        order = np.lexsort((ids, -scores, query_idx))
        n_per_query = np.diff(run_starts(query_idx[order]), append=len(order))
        ranks = segment_positions(np.ones_like(n_per_query), n_per_query)
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self._best = query_idx[top_k], ids[top_k], scores[top_k]
        self.floors[query_idx[kth]] = np.maximum(
            self.floors[query_idx[kth]], scores[kth]
        )


def two_phase_search(
    index: DataFrame,
    queries: DataFrame,
    initial_probes_fn: Callable[[DataFrame], DataFrame],
    remaining_probes_fn: Callable[[DataFrame], DataFrame],
    scan_fn: Callable[[Tile], None],
    k: int,
) -> DataFrame:
    """Scan each query's most promising shards, then the rest using its k-th score as a lower bound.

    Both probe functions return one row per query and ``shard`` to scan. The second receives the
    lower bound in ``floor``, which is null if the first phase found fewer than ``k`` results.
    """
    if k < 1:
        raise ValueError("A search must ask for one neighbour at least")
    order = [F.desc("score"), F.desc("beyond"), "vec_id"]
    initial_probes = initial_probes_fn(queries).withColumn(
        "floor", F.lit(None).cast("double")
    )
    initial_top_k = materialize(
        top_k_per_group(
            _scan_shards(index, initial_probes, scan_fn, k), ["query_id"], order, k
        )
    )
    kth_best = initial_top_k.filter(f"rank_no = {k} AND (beyond IS NULL OR score > 0)")
    lower_bounds = kth_best.selectExpr("query_id AS vec_id", "double(score) AS floor")
    remaining_probes = remaining_probes_fn(
        materialize(queries.join(lower_bounds, "vec_id", "left"))
    )
    matches = initial_top_k.drop("rank_no").union(
        _scan_shards(index, remaining_probes, scan_fn, k)
    )
    ranked = top_k_per_group(matches, ["query_id"], order, k)
    return ranked.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def _scan_shards(
    index: DataFrame, probes: DataFrame, scan_fn: Callable, k: int
) -> DataFrame:
    n_bands = F.ceil(F.count("*") / BAND_QUERIES).alias("n_bands")
    band_counts = materialize(probes.groupBy("shard").agg(n_bands))
    n_tiles = band_counts.agg(F.sum("n_bands")).first()[0] or 0
    n_tasks = max(get_shuffle_partitions(index.sparkSession), n_tiles // TILES_PER_TASK)

    def group_by_tile(df: DataFrame, band_expr: str):
        banded = (
            df.join(band_counts, "shard")
            .withColumn("band", F.expr(band_expr))
            .drop("n_bands")
        )
        return banded.repartition(n_tasks, "shard", "band").groupBy("shard", "band")

    def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        sorted_candidates = candidates.sort_by(
            [("norm", "descending"), ("vec_id", "ascending")]
        )
        tile = Tile(queries.sort_by("vec_id"), sorted_candidates, k)
        scan_fn(tile)
        return tile.result()

    score_type = index.schema["embedding"].dataType.elementType.simpleString()
    return (
        group_by_tile(probes, "pmod(xxhash64(vec_id), n_bands)")
        .cogroup(group_by_tile(index, "explode(sequence(0L, n_bands - 1))"))
        .applyInArrow(
            scan_tile, f"query_id long, vec_id long, score {score_type}, beyond string"
        )
    )


def _products(
    a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray
) -> np.ndarray:
    """Compute the inner products of selected row pairs, gathering in chunks to limit memory use."""
    chunk_size = _MAX_GATHER_ELEMENTS // a.shape[1] + 1
    products = np.empty(len(in_a), a.dtype)
    for start in range(0, len(in_a), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", a.take(in_a[chunk], 0), b.take(in_b[chunk], 0)
        )
    return products
