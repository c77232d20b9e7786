"""Tests for the shuffle volume of searches and comparisons, using synthetic words."""

from collections.abc import Callable

import pytest

from lexikin.operators import senses, similarity
from lexikin.operators.associations import measure_associations
from lexikin.operators.counts import Counts, Totals, count_features
from lexikin.plans.stores import SimilarityStore
from lexikin.sources import vector_index
from lexikin.sources.scratch import materialize
from lexikin.sources.vector_index import VectorIndex
from tests.support import assert_rows_equal, temporary_conf, sum_shuffle_metric


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def track_stored_table_metric(
    monkeypatch, module, metric_fn: Callable = sum_shuffle_metric
) -> list[int]:
    """Patch ``module.materialize`` to append each DataFrame's metric to the returned list."""
    metric_values = []

    def record_and_materialize(rows):
        metric_values.append(metric_fn(rows))
        return materialize(rows)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return metric_values


def make_grid_profiles(spark, grid_size: int):
    """Build a profile for each point of a square grid, with ten lines through it as features.

    ``grid_size`` must be prime so that no two points share more than one line.
    """
    point_expr = "(id div 10)"
    line_expr = (
        f"({point_expr} div {grid_size} * (id % 10) + {point_expr}) % {grid_size}"
    )
    return spark.range(10 * grid_size**2).selectExpr(
        f"string({point_expr}) AS lexeme",
        f"concat(id % 10, '-', {line_expr}) AS feature",
        "1D AS weight",
    )


def test_edges_outside_neighbour_list_are_not_shuffled(spark):
    n_lexemes, offsets = 401, range(19, 39)
    thesaurus = spark.range(n_lexemes * len(offsets)).selectExpr(
        "string(id div 20) AS lexeme",
        "int(id % 20 + 1) AS rank_no",
        f"string((id div 20 + {offsets.start} + id % 20) % {n_lexemes}) AS neighbour",
        "0.5D AS cosine",
    )
    edges = senses._build_neighbour_edges(thesaurus)
    rank_pairs = [(1, 20), (20, 1)]
    assert_rows_equal(
        edges,
        [
            (str(lexeme), *ranks, 500_000_000)
            for lexeme in range(n_lexemes)
            for ranks in rank_pairs
        ],
    )
    assert sum_shuffle_metric(edges) < 3 * n_lexemes * len(offsets)


def make_shared_feature_counts(spark, feature_expr: str) -> tuple:
    """Build all pairs of 20 lexemes, and counts in which every lexeme has the same 300 features."""
    pairs = spark.range(400).selectExpr(
        "string(id div 20) AS l1", "string(id % 20) AS l2"
    )
    cooccurrences = spark.range(6000).selectExpr(
        "string(id div 300) AS lexeme",
        f"{feature_expr} AS feature",
        "pmod(xxhash64(id), 999) count_lf",
    )
    lexemes = spark.range(20).selectExpr(
        "string(id) AS lexeme", "200000 + id AS count_l"
    )
    counts = Counts(
        cooccurrences,
        lexemes,
        materialize(count_features(cooccurrences)),
        Totals(10**7, 3 * 10**6),
    )
    return pairs.filter("l1 < l2"), counts


def comparison_shuffle_bytes(rows) -> int:
    return (
        sum_shuffle_metric(rows, "shuffleBytesWritten")
        if "imprecise" in rows.columns
        else 0
    )


def test_joining_counts_shuffles_fewer_bytes_with_same_similarities(spark, monkeypatch):
    pairs, counts = make_shared_feature_counts(spark, "string(id % 300)")
    shuffle_bytes = track_stored_table_metric(
        monkeypatch, similarity, comparison_shuffle_bytes
    )
    expected = similarity.compare_vectors(
        pairs, similarity.build_pair_vectors(pairs, counts)
    ).collect()
    assert_rows_equal(similarity.compare_pairs(pairs, counts), expected)
    associations_bytes, counts_bytes = filter(None, shuffle_bytes)
    assert counts_bytes < 0.7 * associations_bytes


def test_refresh_writes_associations_without_reading_them_back(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(VectorIndex, "look_up", lambda *_: pytest.fail("read back"))
    store = SimilarityStore(spark, str(tmp_path))
    store.refresh(*make_shared_feature_counts(spark, "string(id % 300)"))
    assert store.read().filter("in_gold").count() == 190
    (associations_dir,) = tmp_path.glob("associations*")
    assert spark.read.parquet(str(associations_dir)).count() == 6000


def test_long_feature_names_do_not_inflate_pair_join_shuffle(spark, monkeypatch):
    shuffle_bytes = track_stored_table_metric(
        monkeypatch, similarity, comparison_shuffle_bytes
    )
    expected = similarity.compare_pairs(
        *make_shared_feature_counts(spark, "string(id % 300)")
    ).collect()
    long_name_inputs = make_shared_feature_counts(spark, "sha2(string(id % 300), 256)")
    assert_rows_equal(similarity.compare_pairs(*long_name_inputs), expected)
    short_name_bytes, long_name_bytes = filter(None, shuffle_bytes)
    assert long_name_bytes < 1.2 * short_name_bytes


def test_refresh_sorts_counts_and_writes_derived_associations(
    spark, monkeypatch, tmp_path
):
    sorted_columns = []

    def record_and_materialize(rows, **layout):
        sorted_columns.append(rows.columns)
        return materialize(rows, **layout)

    monkeypatch.setattr(vector_index, "materialize", record_and_materialize)
    pairs, counts = make_shared_feature_counts(spark, "string(id % 300)")
    SimilarityStore(spark, str(tmp_path)).refresh(pairs, counts)
    assert sorted_columns == [["lexeme", "feature", "count_lf", "count_l", "count_f"]]
    (associations_dir,) = tmp_path.glob("associations*")
    actual = VectorIndex(spark, str(associations_dir)).look_up(counts.lexemes)
    assert_rows_equal(actual, measure_associations(counts).collect(), tolerance=0)
