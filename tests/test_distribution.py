"""Tests for the helpers that mitigate data skew from hot keys and large groups."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from lexikin.operators.joins import lookup_join, tiled_join
from lexikin.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    top_k_per_group,
)
from tests.support import assert_rows_equal, physical_plan, temporary_conf, table


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    with (
        temporary_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_rows_are_numbered_without_gaps(spark, n_rows):
    keys = random.Random(1).sample(range(10_000), n_rows)
    numbered = add_row_numbers(
        table(spark, "key int", [(key,) for key in keys]), ["key"], "n"
    )
    assert_rows_equal(numbered, zip(sorted(keys), itertools.count(1)))


def test_running_totals_accumulate_across_range_partitions(spark):
    sizes = {"hot": 400, "a": 1, "z": 30}
    rows = [(group, n) for group, size in sizes.items() for n in range(size)]
    df = table(spark, "g string, n int", rows)
    totals = add_running_totals(df, ["g"], [F.desc("n")], {"s": F.col("n")})
    expected = [(g, n, sum(range(n, sizes[g])), sum(range(sizes[g]))) for g, n in rows]
    assert_rows_equal(totals.select("g", "n", "s", "s_total"), expected)
    assert (
        totals.filter("g = 'hot'").select(F.spark_partition_id()).distinct().count() > 2
    )


def test_tiled_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    left_keys = (
        ["hot"] * 120
        + ["wide"] * 50
        + ["plain", "left only", None]
        + ["unmatched"] * 40
    )
    right_keys = ["hot"] * 90 + ["wide", "plain", "plain", "right only", None]
    left = table(spark, "a int, key string", enumerate(left_keys))
    right = table(spark, "b int, key string", enumerate(right_keys))
    joined = tiled_join(left, right, "key", ["a"], ["b"], tile_rows=16)
    assert_rows_equal(joined, left.join(right, "key").collect())
    partition_sizes = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 120 * 90 / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_without_shuffling_hot_keys(spark, how):
    key_expr = "element_at(array('hot', 'hot', 'unmatched', null, string(id % 99)), int(id % 5) + 1)"
    df = spark.range(0, 3000, 1, 8).selectExpr("id", f"{key_expr} AS key")
    lookup_df = table(
        spark, "value int, key string", enumerate(["hot", None, *map(str, range(50))])
    )
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert_rows_equal(joined, df.join(lookup_df, "key", how).collect())
    partition_sizes = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] <= 3000 / 8


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = table(spark, "g int, n int", [(n % 2, n) for n in range(50)]).repartition(4)
    top_k = top_k_per_group(df, ["g"], [F.desc("n")], 2)
    assert "row_number(), 2, Partial" in physical_plan(top_k)
    assert_rows_equal(top_k, [(0, 48, 1), (0, 46, 2), (1, 49, 1), (1, 47, 2)])
