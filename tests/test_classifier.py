"""Tests for cross-validation folds, metrics and models: invariants and held-out accuracy."""

import math
import random
import weakref
from collections import Counter
from dataclasses import replace

import pytest

from lexikin.ml import folds, metrics
from lexikin.ml.dataset import TrainingData
from lexikin.operators.similarity import SIMILARITY_COLUMNS
from lexikin.queries import training
from lexikin.queries.sql import build_duckdb_sql
from tests.support import run_sql, table, write_table

SCHEMA = "id bigint, label boolean, " + ", ".join(
    f"{name} double" for name in SIMILARITY_COLUMNS
)


def run_reference_query(name, data_dir):
    return run_sql(build_duckdb_sql(name), data_dir)[1]


def make_training_data(spark, labels: list[bool], signal: float = 0.0) -> TrainingData:
    """Generate random features, adding ``signal`` to the first feature of positive rows.

    Two features are uninformative: one is constant and one is always NaN.
    """
    rng = random.Random(7)
    rows = [
        (n, label, rng.random() + signal * label, 1e300, math.nan)
        + tuple(rng.random() for _ in range(21))
        for n, label in enumerate(labels)
    ]
    return TrainingData(
        table(spark, SCHEMA, rows), ["id"], dict.fromkeys(SIMILARITY_COLUMNS, 0.5)
    )


def assert_folds_balanced(fold_numbers):
    sizes = Counter(fold_numbers)
    assert set(sizes) <= set(range(10))
    assert max(sizes.values()) - min(sizes[fold] for fold in range(10)) <= 1


def assert_confusion_matrix_consistent(report):
    assert report.tn + report.fp + report.fn + report.tp == report.instances
    assert report.fn + report.tp == report.positives


@pytest.mark.parametrize(
    "cells, expected",
    [
        (
            (12962, 26, 977, 332),
            (92.9845422116528, 0.92737430, 0.25362872, 0.39832034, 0.3737),
        ),
        (
            (13006, 28, 821, 494),
            (94.0832113736149, 0.94636015, 0.37566540, 0.53783342, 0.5124),
        ),
    ],
)
def test_metrics_for_known_confusion_matrices(spark, cells, expected):
    outcomes = [(False, 0.5), (False, 0.9), (True, 0.0), (True, 1.0)]
    rows = [outcome for outcome, count in zip(outcomes, cells) for _ in range(count)]
    scores = metrics.score(table(spark, "label boolean, p_true double", rows)).first()
    assert tuple(scores[name] for name in metrics.CONFUSION_COLUMNS) == cells
    assert [scores[name] for name in metrics.RATE_METRICS] == pytest.approx(
        expected[:4], abs=1e-8
    )
    assert round(scores.kappa, 4) == expected[4]


def test_folds_are_stratified(spark, awkward_dir):
    rows = training.stratified_folds(spark, awkward_dir).collect()
    expected_labels = [
        (row[0], row[3]) for row in run_reference_query("label_pairs", awkward_dir)
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_labels)
    for labels in [{True}, {False}, {True, False}]:
        assert_folds_balanced(row.fold for row in rows if row.label in labels)


def test_folds_depend_on_seed_but_not_partitioning(spark):
    df = make_training_data(spark, [n % 7 == 0 for n in range(95)]).rows.select(
        "id", "label"
    )
    baseline, repartitioned, reseeded = (
        sorted(folds.assign_stratified_folds(input_df, ["id"], seed=seed).collect())
        for input_df, seed in [(df, 23), (df.repartition(7), 23), (df, 24)]
    )
    assert baseline == repartitioned != reseeded
