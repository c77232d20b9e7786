"""Queries for evaluating the logged predictions of any number of models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.ml import metrics
from lexikin.operators.counts import count_pairs
from lexikin.queries import inputs
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import read_table

MODEL_KEY = ["model_name"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), MODEL_KEY)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1, pooled over its folds."""
    return _compute_metrics(
        spark, data_dir, MODEL_KEY, [*metrics.CONFUSION_COLUMNS, *metrics.RATE_METRICS]
    )


def classification_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's kappa and the absolute and squared errors of its probabilities."""
    return _compute_metrics(spark, data_dir, MODEL_KEY, metrics.ERROR_METRICS)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold metrics to show whether differences between models are just noise."""
    return _compute_metrics(
        spark,
        data_dir,
        [*MODEL_KEY, "fold"],
        [*metrics.CONFUSION_COLUMNS, *metrics.RATE_METRICS],
    )


def calibration_curve(
    spark: SparkSession, data_dir: str, n_bins: int = 10
) -> DataFrame:
    """Compute the calibration curve of each model's predicted probabilities."""
    return metrics.compute_calibration(
        _read_predictions(spark, data_dir), MODEL_KEY, n_bins
    )


def prediction_examples(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """List each model's ``k`` most confident predictions per outcome."""
    examples = metrics.get_most_confident(
        _read_predictions(spark, data_dir), MODEL_KEY, "prediction_id", k
    )
    return examples.select(
        *MODEL_KEY, "outcome", "rank_no", "prediction_id", "word1", "word2", "p_true"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve and flag the threshold with the best F1."""
    return metrics.threshold_curve(_read_predictions(spark, data_dir), MODEL_KEY)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log").withColumnRenamed(
        "related", "label"
    )


def _compute_metrics(
    spark: SparkSession, data_dir: str, group_by: list[str], metric_names: list[str]
) -> DataFrame:
    scores = metrics.score(_read_predictions(spark, data_dir), group_by)
    return scores.selectExpr(*group_by, "n_scored AS instances", *metric_names)
