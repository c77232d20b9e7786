"""Tests for the correctness and shuffle volume of pairwise feature alignment."""

import itertools
import math
import random

from lexikin.operators import vectors
from lexikin.operators.vectors import (
    align_features,
    join_shared_features,
    compute_vector_sizes,
)
from tests.support import assert_rows_equal, temporary_conf, sum_shuffle_metric, table


def make_overlapping_vectors(spark, n_features: int, step: int):
    """Build all pairs of 20 lexemes, and vectors with successive feature ranges offset by ``step``."""
    pairs = table(
        spark, "l1 string, l2 string", itertools.combinations(map(str, range(20)), 2)
    )
    entries = spark.range(20 * n_features).selectExpr(
        f"string(id div {n_features}) AS lexeme",
        f"md5(string(id div {n_features} * {step} + id % {n_features})) AS feature",
        "sqrt(id) AS x",
    )
    return pairs, entries


def test_aligned_rows_are_not_shuffled(spark):
    aligned = align_features(*make_overlapping_vectors(spark, n_features=200, step=50))
    assert sum_shuffle_metric(aligned) < aligned.count() / 20


def test_segmentation_banding_and_hash_collisions_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "HASHED_SEGMENT_FEATURES", 2)
    monkeypatch.setattr(vectors, "TILE_ROWS", 5)
    names = spark.range(300_000).selectExpr("md5(string(id)) AS name")
    names_by_hash = (
        names.selectExpr("name", "hash(name) AS h")
        .groupBy("h")
        .agg({"name": "collect_list"})
    )
    f1, f2 = names_by_hash.toDF("h", "names").filter("size(names) = 2").first().names
    rng = random.Random(3)
    weights = {
        f"w{n}": {f"f{i}": rng.random() for i in rng.sample(range(40), n)}
        for n in (1, 5, 33)
    }
    weights |= {
        "one": {f1: 0.0},
        "two": {f2: math.nan},
        "both": {f1: 1.0, f2: -math.inf},
    }
    weights |= {"none": {}, None: {}}
    rows = [
        (name, *entry) for name, vector in weights.items() for entry in vector.items()
    ]
    entries = table(spark, "lexeme string, feature string, x double", rows)
    pairs = table(spark, "l1 string, l2 string", itertools.product(weights, repeat=2))
    expected = [
        (
            l1,
            l2,
            f,
            f in weights[l1],
            f in weights[l2],
            weights[l1].get(f, 0.0),
            weights[l2].get(f, 0.0),
        )
        for l1, l2 in itertools.product(weights, repeat=2)
        for f in weights[l1] | weights[l2]
    ]
    assert_rows_equal(align_features(pairs, entries), expected)
    expected_shared = [row[:3] + row[5:] for row in expected if row[3] and row[4]]
    assert_rows_equal(
        join_shared_features(pairs, entries, compute_vector_sizes(entries)),
        expected_shared,
    )


def test_shared_features_of_each_pair_are_in_one_partition(spark):
    pairs, entries = make_overlapping_vectors(spark, n_features=100, step=0)
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            shared = join_shared_features(pairs, entries, compute_vector_sizes(entries))
            pair_partitions = (
                shared.selectExpr("l1", "l2", "spark_partition_id()")
                .distinct()
                .collect()
            )
    assert (
        len(pair_partitions) == pairs.count()
        and len({row[2] for row in pair_partitions}) > 1
    )


def test_large_vector_is_not_replicated_for_pairs_that_probe_few_features(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "HASHED_SEGMENT_FEATURES", 16)
    monkeypatch.setattr(vectors, "TILE_ROWS", 8)

    def count_shuffled_records(n_pairs: int) -> int:
        entry_exprs = ["md5(string(id)) AS feature", "sqrt(id) AS x"]
        large_vector = spark.range(16 * n_pairs).selectExpr(
            "'thing' AS lexeme", *entry_exprs
        )
        entries = large_vector.union(
            spark.range(2 * n_pairs).selectExpr("string(id div 2)", *entry_exprs)
        )
        pairs = spark.range(n_pairs).selectExpr("string(id) AS l1", "'thing' AS l2")
        shared = join_shared_features(pairs, entries, compute_vector_sizes(entries))
        assert len(shared.collect()) == 2 * n_pairs
        return sum_shuffle_metric(shared)

    assert count_shuffled_records(512) < 4.5 * count_shuffled_records(128)
