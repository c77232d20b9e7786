"""Tests for sparse similarity measures, which visit only shared features, against a dense reference."""

import itertools
import math
import random

import numpy as np
import pytest

from lexikin.operators.similarity import compare_vectors
from lexikin.operators.vectors import (
    pack_vectors,
    join_shared_features,
    unpack_vectors,
    compute_vector_sizes,
)
from tests.support import assert_rows_equal, table


def make_vector_table(spark, vectors):
    rows = [
        (name, *entry) for name, vector in vectors.items() for entry in vector.items()
    ]
    return table(spark, "lexeme string, feature string, x double", rows)


def reference_dense_measures(left: dict, right: dict) -> list[float]:
    features = sorted(left | right)
    a, b = (
        np.array([vector.get(name, 0.0) for name in features])
        for vector in (left, right)
    )
    mask_a, mask_b = (
        np.array([name in vector for name in features]) for vector in (left, right)
    )
    with np.errstate(all="ignore"):
        midpoint = (a + b) / 2
        return [
            np.abs(a - b).sum(),
            np.sqrt(((a - b) ** 2).sum()),
            (a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())),
            np.minimum(a, b).sum() / np.maximum(a, b).sum(),
            2 * np.minimum(a, b).sum() / (a + b).sum(),
            (a * np.log(a / midpoint))[mask_a].sum()
            + (b * np.log(b / midpoint))[mask_b].sum(),
        ]


def assert_measures_match_reference(spark, vectors, pairs):
    pairs_df = table(spark, "l1 string, l2 string", pairs)
    actual = compare_vectors(pairs_df, make_vector_table(spark, vectors))
    expected = [
        (l1, l2, *reference_dense_measures(vectors[l1], vectors[l2]))
        for l1, l2 in pairs
        if vectors[l1] or vectors[l2]
    ]
    assert_rows_equal(actual, expected)


def test_all_combinations_of_missing_zero_negative_and_non_finite_values(spark):
    values = [None, 0.0, 2.0, -2.0, 0.5, math.inf, -math.inf, math.nan]
    vectors = {
        repr(entries): {
            name: value for name, value in zip("fg", entries) if value is not None
        }
        for entries in itertools.product(values, repeat=2)
    }
    assert_measures_match_reference(
        spark, vectors, list(itertools.product(vectors, repeat=2))
    )


def test_long_vectors_in_many_pairs(spark):
    rng = random.Random(5)
    sizes = {"general": 1200, "popular": 300} | {
        f"w{n}": rng.choice([3, 310]) for n in range(560)
    }
    vectors = {
        name: {f"f{n}": rng.uniform(0.1, 9) for n in rng.sample(range(1500), size)}
        for name, size in sizes.items()
    }
    assert_measures_match_reference(
        spark, vectors, list(itertools.product(vectors, ["general", "popular"]))
    )


def test_avoids_catastrophic_cancellation_for_nearly_equal_vectors(spark):
    vectors = {
        "a": {"f": 1e9, "g": 1.0},
        "b": {"f": 1e9},
        "c": {"f": 1e9, "h": -1e-9},
        "d": {"f": 1.0},
        "e": {"f": 1e9, "g": 0.0},
    }
    assert_measures_match_reference(
        spark, vectors, list(itertools.product(vectors, repeat=2))
    )


def test_supports_custom_measure(spark):
    vectors = make_vector_table(
        spark, {"a": {"f": 1.0, "g": 2.0}, "b": {"g": 5.0, "h": 2.0}}
    )
    measures = {"cubic": lambda sums: sums.union(lambda a, b: f"pow({b} - {a}, 3)")}
    pairs = table(spark, "l1 string, l2 string", ["ab", "ba"])
    actual = compare_vectors(pairs, vectors, measures)
    assert actual.columns == ["l1", "l2", "x_cubic"]
    assert_rows_equal(actual, [("a", "b", 34.0), ("b", "a", -34.0)])


def test_shared_features_preserve_pair_order_regardless_of_vector_size(spark):
    vectors = make_vector_table(spark, {"a": {"f": 1.0}, "b": {"f": 2.0, "g": 3.0}})
    pairs = table(spark, "l1 string, l2 string", ["ab", "ba", "ax"])
    shared = join_shared_features(pairs, vectors, compute_vector_sizes(vectors))
    assert_rows_equal(shared, [("a", "b", "f", 1.0, 2.0), ("b", "a", "f", 2.0, 1.0)])


@pytest.mark.parametrize("segment_features", [1, 7, 100])
def test_packed_vectors_have_bounded_row_size_and_round_trip(spark, segment_features):
    vectors = {
        "long": {f"f{n:02}": float(n) for n in range(30)},
        "odd": {"ｚ": math.nan, "𐐨": 1.0},
    }
    packed = pack_vectors(make_vector_table(spark, vectors), segment_features)
    assert max(len(row.entries) for row in packed.collect()) == min(
        segment_features, 30
    )
    expected = [
        (name, feature, position, len(vector), vector[feature])
        for name, vector in vectors.items()
        for position, feature in enumerate(sorted(vector), 1)
    ]
    assert_rows_equal(unpack_vectors(packed), expected)
