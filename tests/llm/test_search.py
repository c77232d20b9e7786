"""Test exact and approximate inner product search against brute force."""

import math
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lexikin.llm import approximate_search, exact_search, queries, search
from lexikin.llm.approximate_search import IVFIndex
from lexikin.llm.exact_search import NormIndex
from tests.llm.support import embeddings, read_table_rows
from tests.support import assert_rows_equal

INVALID_VECTOR_ROWS = [
    (-1, None),
    (-2, [1, None]),
    (-3, [math.nan, 1]),
    (-4, [1, -math.inf]),
    (None, [9, 9]),
]


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id, query in query_rows:
        scores = (vectors * query).sum(axis=1)
        top_indices = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        results += [
            (query_id, r, int(ids[n]), scores[n].item())
            for r, n in enumerate(top_indices, 1)
        ]
    return results


def make_skewed_vectors(n_rows: int, dimension: int) -> np.ndarray:
    """Generate clustered vectors with widely varying norms, a third of them identical."""
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(12, dimension)) * np.geomspace(3, 0.3, dimension)
    vectors = centroids[rng.integers(12, size=n_rows)] + rng.normal(
        size=(n_rows, dimension)
    )
    vectors *= rng.lognormal(sigma=0.7, size=(n_rows, 1))
    vectors[::3] = 3 * centroids[0]
    return vectors.astype(np.float32).astype(float)


def make_tile(spark, vectors: np.ndarray, rotation: np.ndarray) -> search.Tile:
    valid_df = search.filter_valid_vectors(
        embeddings(spark, list(enumerate(vectors.tolist())))
    )
    extra_columns = ["double(null) AS floor", "0 AS list", "array(0) AS lists"]
    rows = (
        search.add_norm_and_direction(valid_df, rotation)
        .selectExpr("*", *extra_columns)
        .toArrow()
    )
    return search.Tile(rows[:40], rows.sort_by([("norm", "descending")]), k=5)


def assert_good_approximation(
    actual: list, rows: list[tuple], query_rows: list[tuple], k: int
) -> float:
    expected = brute_force_top_k(rows, query_rows, k)
    vectors = dict(rows)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in actual:
        assert query_id != vec_id
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall >= 0.9
    return recall


@pytest.mark.parametrize("kind", [pa.int64(), pa.float32()], ids=str)
def test_exact_search_matches_brute_force_across_tiles(spark, monkeypatch, kind):
    monkeypatch.setattr(search, "BAND_QUERIES", 30)
    monkeypatch.setattr(exact_search, "MILESTONES", 5)
    vectors = make_skewed_vectors(1500, 13)
    vectors = np.floor(vectors).astype(int) if kind == pa.int64() else vectors
    vectors[[20, 21, 50]] = 0
    rows = list(enumerate(vectors.tolist()))
    input_df = embeddings(spark, rows, kind)
    result_df = NormIndex(input_df, shard_rows=128).search(
        input_df.filter("vec_id % 20 = 0"), k=7
    )
    assert_rows_equal(
        result_df, brute_force_top_k(rows, rows[::20], 7), tolerance=1e-12
    )


def test_approximate_search_maintains_recall_on_skewed_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "BAND_QUERIES", 100)
    rows = list(enumerate(make_skewed_vectors(4000, 32).tolist()))
    input_df = embeddings(spark, rows)
    index = IVFIndex(input_df, sample_rows=1000, shard_rows=500)
    query_df = input_df.filter("vec_id % 10 = 0")
    n_probes = index.probes_for_recall(query_df, k=10)
    result_df = index.search(query_df, 10, n_probes)
    recall = assert_good_approximation(result_df.collect(), rows, rows[::10], 10)
    assert n_probes < 45 and index.recall(query_df, result_df, 10) == pytest.approx(
        recall, abs=0.03
    )


def test_inverted_list_count_scales_beyond_sampled_centroids(spark):
    rows = list(enumerate(make_skewed_vectors(4000, 32).tolist()))
    input_df = embeddings(spark, rows)
    index = IVFIndex(input_df, sample_rows=128)
    assert len(index._lists.centres) <= 16 and len(index._lists) >= 48
    actual = index.search(input_df.filter("vec_id % 20 = 0"), 10).collect()
    assert_good_approximation(actual, rows, rows[::20], 10)


def test_exact_and_approximate_scans_prune_most_pairs_early(spark, monkeypatch):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(4000, 32)) * np.geomspace(4, 0.1, 32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    original_products = search._products
    n_products = Counter()

    def count_products(a, b, a_indices, b_indices):
        n_products[a.shape[1]] += len(a_indices)
        return original_products(a, b, a_indices, b_indices)

    monkeypatch.setattr(search, "_products", count_products)
    exact_tile = make_tile(spark, vectors, np.eye(32))
    exact_search._scan_by_norm(exact_tile)
    approximate_tile = make_tile(
        spark, vectors, np.linalg.qr(rng.normal(size=(32, 32))).Q
    )
    approximate_search._scan_inverted_lists(
        approximate_tile, approximate_search.PRUNING_MARGIN
    )
    n_pairs = 2 * 40 * len(vectors)
    assert n_products[8] < 0.2 * 3 * n_pairs and n_products[32] < 0.08 * n_pairs
    join_keys = ["query_id", "vec_id"]
    common_pairs = exact_tile.result().join(
        approximate_tile.result(), join_keys, join_type="left semi"
    )
    assert len(common_pairs) >= 0.98 * 200


@pytest.mark.parametrize("index", [NormIndex, IVFIndex])
def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark, index):
    rows = [
        (0, [1, 2]),
        (1, [-1]),
        (2, [0, 0]),
        (3, [2, 0, 5]),
        (3, [2, 0, 5]),
        (4, [0, 1]),
    ]
    input_df = embeddings(spark, rows + INVALID_VECTOR_ROWS)
    result_df = index(input_df).search(
        embeddings(spark, [rows[0], rows[0], (0, [0, 1]), *INVALID_VECTOR_ROWS]), k=9
    )
    zero_vector_matches = [(2, 0.0)] if index is NormIndex else []
    expected = [(3, 2.0), (3, 2.0), (4, 2.0), *zero_vector_matches, (1, -1.0)]
    assert_rows_equal(
        result_df, [(0, rank, *row) for rank, row in enumerate(expected, 1)]
    )


@pytest.mark.parametrize("index", [NormIndex, IVFIndex])
def test_handles_empty_index_or_empty_queries(spark, index):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert index(empty_df).search(single_row_df, k=3).isEmpty()
    assert index(single_row_df).search(empty_df, k=3).isEmpty()


def test_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [
        (0, [2**31, 1]),
        (1, [2**31, 0]),
        (2, [2**31, 1]),
        (3, [2**40, 0]),
        (4, [-(2**62), 0]),
    ]
    input_df = embeddings(spark, rows, pa.int64())
    result_df = (
        NormIndex(input_df).search(input_df.filter("vec_id = 0"), k=4).drop("query_id")
    )
    assert_rows_equal(
        result_df,
        [(1, 3, 2**63 - 1), (2, 2, 2**62 + 1), (3, 1, 2**62), (4, 4, 1 - 2**63)],
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_ranking_is_exact_when_products_overflow_int64(spark, sign):
    rows = [
        (0, [sign * 2**40, sign]),
        *((n, [2**40 + n // 3, n % 3]) for n in range(1, 10)),
    ]
    input_df = embeddings(spark, rows, pa.int64())
    result_df = (
        NormIndex(input_df, shard_rows=4)
        .search(input_df.filter("vec_id = 0"), k=3)
        .drop("query_id")
    )
    expected_ids = [9, 8, 7] if sign > 0 else [1, 2, 3]
    assert_rows_equal(
        result_df,
        [(rank, n, sign * (2**63 - 1)) for rank, n in enumerate(expected_ids, 1)],
    )


def test_exact_query_matches_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        sql = files("lexikin.llm").joinpath("top_inner_products.sql").read_text()
        assert_rows_equal(
            queries.top_inner_products(spark, medium_dir),
            connection.sql(sql).fetchall(),
        )


def test_approximate_query_meets_recall_target(spark, medium_dir):
    rows = sorted(read_table_rows(medium_dir, "embeddings", "vec_id", "embedding"))
    actual = queries.approximate_neighbours(spark, medium_dir).collect()
    assert_good_approximation(
        actual, rows, [row for row in rows if row[0] % 20 == 0], 20
    )
