"""Approximate top-k inner product search using an IVF index with adaptive dimension sampling.

After a random rotation, the squared distance between two unit vectors over their first d of D
dimensions is close to d / D of the full squared distance. After each block of columns, a hypothesis
test prunes candidates whose partial distance is too large to reach the query's top k (Gao and Long,
"High-dimensional approximate nearest neighbor search: with reliable and efficient distance
comparison operations", 2023).

Only the centroids are fitted on a sample. Every row is indexed, and the number of lists to probe is
calibrated by measuring recall against brute-force search. The number of lists grows with the square
root of the row count. When the sample is too small to fit more centroids, each cluster is
subdivided by a shared second-level residual quantizer.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.llm.search import (
    CHUNK_ROWS,
    SHARD_ROWS,
    Tile,
    column_block_ends,
    to_matrix,
    deduplicate_by_id,
    two_phase_search,
    shape,
    filter_valid_vectors,
    add_norm_and_direction,
)
from lexikin.llm.texts import segment_ids
from lexikin.operators.ordering import top_k_per_group
from lexikin.sources.scratch import materialize

SAMPLE_ROWS = 32_768
SAMPLE_ROWS_PER_LIST = 8
KMEANS_ITERATIONS = 8
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.97

# At this margin, each test prunes a true neighbour with a probability of about 0.1%.
PRUNING_MARGIN = 2.1


@dataclass(frozen=True)
class _Lists:
    """Coarse quantizer in which each list's centroid is one of ``centres`` plus one of ``offsets``.

    ``spreads`` holds, for each centre, the per-dimension standard deviation within its lists.
    """

    centres: np.ndarray
    offsets: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, rng: np.random.Generator
    ) -> "_Lists":
        n_centroids = max(min(n_lists, len(sample) // SAMPLE_ROWS_PER_LIST), 1)
        centroids, labels = _fit_kmeans(sample, n_centroids, rng)
        residuals = sample - centroids[labels]
        offsets = np.zeros_like(sample[:1])
        if n_lists >= 2 * n_centroids:
            offsets, offset_labels = _fit_kmeans(residuals, n_lists // n_centroids, rng)
            residuals -= offsets[offset_labels]
        variances = np.bincount(labels, (residuals**2).mean(axis=1)) / np.bincount(
            labels
        )
        return cls(centroids, offsets, np.sqrt(variances))

    def __len__(self) -> int:
        return len(self.centres) * len(self.offsets)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        labels = _assign_to_centroids(vectors, self.centres)
        return labels * len(self.offsets) + _assign_to_centroids(
            vectors - self.centres[labels], self.offsets
        )

    def by_promise(self, query: np.ndarray) -> np.ndarray:
        """Return list ids ranked by the query's mean score plus two standard deviations."""
        upper_bounds = self.centres @ query + 2 * np.linalg.norm(query) * self.spreads
        return np.argsort(
            -np.add.outer(upper_bounds, self.offsets @ query).ravel(), stable=True
        )


class IVFIndex:
    """Inverted file (IVF) index of vectors. Large lists are split across several shards.

    Rows are excluded if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ):
        vectors = _filter_nonzero_vectors(vectors)
        n_rows, dimension = shape(vectors)
        rng = np.random.default_rng(seed)
        sample = to_matrix(
            _sample_by_hash(vectors, n_rows, sample_rows)["embedding"], dimension
        )
        n_lists = math.isqrt(n_rows)
        lists = _Lists.fit(
            sample if len(sample) else np.zeros((1, dimension)), n_lists, rng
        )
        self._lists, self._shard_rows = lists, shard_rows
        self._rotation = np.linalg.qr(rng.standard_normal((dimension, dimension))).Q
        assigned_df = materialize(
            add_norm_and_direction(
                vectors,
                self._rotation,
                lambda rows: {"list": lists.nearest(rows)},
                ("list long",),
            )
        )
        list_sizes = dict(assigned_df.groupBy("list").count().collect())
        starts = np.cumsum(
            [0, *(list_sizes.get(list_id, 1) for list_id in range(len(lists)))]
        )
        self._starts = F.from_json(F.lit(json.dumps(starts.tolist())), "array<long>")
        start = self._start(F.col("list"))
        end = self._start(F.col("list") + 1)
        position = start + F.pmod(F.xxhash64("vec_id", "norm"), end - start)
        self._rows = assigned_df.withColumn("shard", F.floor(position / shard_rows))

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int | None = None,
        margin: float = PRUNING_MARGIN,
    ) -> DataFrame:
        """Return the top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Every indexed row whose id differs from the query's is a candidate, including duplicates.
        Ties are broken by the smaller id. Queries are deduplicated by id, keeping the greatest
        vector. A query probes more than ``n_probes`` lists only if those contain too few rows. The
        result is empty if there are no queries or no candidates.
        """
        n_probes = n_probes or self.probes_for_recall(queries, k)
        lists = self._lists
        list_sizes = np.zeros(len(lists), np.int64)
        for list_id, size in (
            self._rows.groupBy("list").agg(F.count_distinct("vec_id")).collect()
        ):
            list_sizes[list_id] = size

        def select_probe_lists(query: np.ndarray) -> np.ndarray:
            ranked_lists = lists.by_promise(query)
            min_probes = (
                np.searchsorted(np.cumsum(list_sizes[ranked_lists]), k, side="right")
                + 1
            )
            return ranked_lists[: max(n_probes, min_probes)].copy()

        def build_probe_column(rows: np.ndarray) -> dict:
            return {
                "lists": pa.array(map(select_probe_lists, rows), pa.list_(pa.int64()))
            }

        prepared_queries = add_norm_and_direction(
            deduplicate_by_id(_filter_nonzero_vectors(queries)),
            self._rotation,
            build_probe_column,
            ("lists array<long>",),
        )
        return two_phase_search(
            self._rows,
            materialize(prepared_queries),
            partial(self._probes, F.slice("lists", 1, 1)),
            partial(self._probes, F.slice("lists", 2, len(list_sizes))),
            partial(_scan_inverted_lists, margin=margin),
            k,
        )

    def probes_for_recall(
        self, queries: DataFrame, k: int, target: float = TARGET_RECALL
    ) -> int:
        """Return the number of probes needed for ``target`` recall on the calibration queries."""
        query_matrix, ground_truth = self._brute_force(queries, k)
        query_indices = ground_truth["trial_no"].to_numpy()
        true_lists = ground_truth["list"].to_numpy()
        probe_counts = [
            rank + 1
            for i, query in enumerate(query_matrix)
            for rank in np.argsort(self._lists.by_promise(query))[
                true_lists[query_indices == i]
            ]
        ]
        return (
            int(np.quantile(probe_counts, target, method="higher"))
            if len(probe_counts)
            else 1
        )

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Return the fraction of the calibration queries' true neighbours found in ``results``."""
        ground_truth = self._brute_force(queries, k)[1]
        if not len(ground_truth):
            return 1.0
        expected_df = results.sparkSession.createDataFrame(ground_truth)
        return expected_df.join(
            results, ["query_id", "vec_id"], "left_semi"
        ).count() / len(ground_truth)

    def _brute_force(self, queries: DataFrame, k: int) -> tuple[np.ndarray, pa.Table]:
        """Return up to ``CALIBRATION_QUERIES`` queries and their exact neighbours over all rows."""
        queries = _filter_nonzero_vectors(queries)
        sample = _sample_by_hash(queries, queries.count(), CALIBRATION_QUERIES)
        dimension = len(self._rotation)
        query_matrix = to_matrix(sample["embedding"], dimension)
        query_ids = sample["vec_id"].to_numpy()

        def top_k_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("vec_id")
                ids = batch["vec_id"].to_numpy()
                scores = np.einsum(
                    "ij,kj->ik", query_matrix, to_matrix(batch["embedding"], dimension)
                )
                scores[query_ids[:, None] == ids] = -np.inf
                top_k = np.argsort(-scores, axis=1, stable=True)[:, :k]
                query_indices = np.repeat(np.arange(len(query_matrix)), top_k.shape[1])
                top_k = top_k.ravel()
                neighbour_columns = [
                    ids[top_k],
                    batch["list"].to_numpy()[top_k],
                    scores[query_indices, top_k],
                ]
                yield pa.record_batch(
                    [query_indices, query_ids[query_indices], *neighbour_columns],
                    column_names,
                )

        column_names = ["trial_no", "query_id", "vec_id", "list", "score"]
        schema = "trial_no long, query_id long, vec_id long, list long, score double"
        scored_df = self._rows.select("vec_id", "list", "embedding").mapInArrow(
            top_k_per_batch, schema
        )
        candidates_df = scored_df.filter("query_id != vec_id")
        return (
            query_matrix,
            top_k_per_group(
                candidates_df, ["trial_no"], [F.desc("score"), "vec_id"], k
            ).toArrow(),
        )

    def _start(self, list_id: Column) -> Column:
        """Return a list's start offset in the concatenation of all lists, which is then sharded."""
        return self._starts[list_id.cast("int")]

    def _probes(self, list_ids: Column, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per shard it probes, with only that shard's lists."""

        def first_shard(list_id: Column) -> Column:
            return F.floor(self._start(list_id) / self._shard_rows)

        def last_shard(list_id: Column) -> Column:
            return F.floor((self._start(list_id + 1) - 1) / self._shard_rows)

        shards = F.flatten(
            F.transform(
                list_ids,
                lambda list_id: F.sequence(first_shard(list_id), last_shard(list_id)),
            )
        )
        shard_lists = F.filter(
            list_ids,
            lambda list_id: F.col("shard").between(
                first_shard(list_id), last_shard(list_id)
            ),
        )
        routed_df = queries.withColumn("shard", F.explode(F.array_distinct(shards)))
        return routed_df.withColumn("lists", shard_lists)


def _fit_kmeans(
    sample: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return up to ``n_centroids`` centroids and each row's cluster label."""
    centroids = rng.permutation(np.unique(sample, axis=0))[:n_centroids]
    for _ in range(KMEANS_ITERATIONS):
        labels = np.unique(
            _assign_to_centroids(sample, centroids), return_inverse=True
        )[1]
        cluster_sizes = np.bincount(labels)
        centroids = np.column_stack(
            [np.bincount(labels, column) / cluster_sizes for column in sample.T]
        )
    return centroids, labels


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(vectors, range(CHUNK_ROWS, len(vectors), CHUNK_ROWS))
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(1) for chunk in chunks]
    )


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    nonzero_df = filter_valid_vectors(df).filter("exists(embedding, x -> x != 0)")
    return nonzero_df.withColumn("embedding", F.col("embedding").cast("array<double>"))


def _sample_by_hash(vectors: DataFrame, n_rows: int, max_rows: int) -> pa.Table:
    """Return a deterministic sample of up to ``max_rows`` rows, selected and ordered by hash."""
    row_hash = F.xxhash64("vec_id", "embedding")
    sampled_df = vectors.filter(F.pmod(row_hash, F.lit(max(n_rows, 1))) < max_rows)
    return sampled_df.orderBy(row_hash).limit(max_rows).toArrow()


def _scan_inverted_lists(tile: Tile, margin: float) -> None:
    dimension = tile.queries.vectors.shape[1]
    scanned_dims = column_block_ends(dimension)
    max_ratios = (
        scanned_dims
        / dimension
        * (1 + margin * np.sqrt(1 / scanned_dims - 1 / dimension)) ** 2
    )

    def passes_distance_test(
        block, cosines, query_tails, candidate_tails, min_cosines
    ) -> np.ndarray:
        distances = 2 - query_tails**2 - candidate_tails**2 - 2 * cosines
        return distances <= max_ratios[block] * (2 - 2 * min_cosines)

    candidate_lists = tile.candidates.rows["list"].to_numpy()
    probe_lists = tile.queries.rows["lists"]
    query_indices = segment_ids(pc.list_value_length(probe_lists).to_numpy())
    probed_ids = pc.list_flatten(probe_lists).to_numpy()
    for list_id in np.unique(probed_ids):
        members = np.flatnonzero(candidate_lists == list_id)
        for start in range(0, len(members), CHUNK_ROWS):
            tile.scan(
                query_indices[probed_ids == list_id],
                members[start : start + CHUNK_ROWS],
                passes_distance_test,
            )
