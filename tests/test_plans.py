"""Tests for physical plan properties that results on small tables cannot verify."""

import pytest
from pyspark.sql import DataFrameWriter

from lexikin import queries
from tests.support import physical_plan, temporary_conf


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that captures all physical plans of a query with auto-broadcast disabled."""
    plans, explain_args = [], []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(physical_plan(writer._df, *explain_args))
        original_write(writer, path)

    def capture_plans(name, *mode):
        explain_args[:] = mode
        with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            final_plan = physical_plan(
                queries.discover_queries()[name](spark, small_dir)
            )
        return "\n".join([*plans, final_plan])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "pair_similarity",
        "gold_vectors",
        "pair_dependency_paths",
    ],
)
def test_scans_corpus_once_and_avoids_unscalable_operators(plans_of, name):
    plans = plans_of(name)
    scans = [
        line
        for line in plans.splitlines()
        if "FileScan" in line and "line:string" in line
    ]
    assert len([scan for scan in scans if "gold_lines" not in scan]) == 1
    for operator in ("Cartesian", "Broadcast", "SinglePartition", "Python", "Arrow"):
        assert operator not in plans


def test_counting_prunes_columns_and_deduplicates_words_before_stemming(plans_of):
    plans = plans_of("lexeme_feature_counts", "formatted").split("== Physical Plan ==")
    assert "ReadSchema: struct<line:string>" in plans[1]
    (stemming_plan,) = [plan for plan in plans if "regexp_replace" in plan]
    assert stemming_plan.index("hashpartitioning(word#") < stemming_plan.index(
        "regexp_replace"
    )


def test_prediction_filter_is_pushed_down(plans_of):
    assert "PushedFilters: [IsNotNull(" in plans_of("prediction_examples")
