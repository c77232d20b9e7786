"""Evaluation metrics for predictions with a true ``label`` and relatedness probability ``p_true``.

Metrics are computed from counts pooled over all rows of a group, using IEEE 754 division.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.operators.ordering import add_running_totals, top_k_per_group
from lexikin.sources.scratch import materialize

DECISION_THRESHOLD = 0.5

CONFUSION_COLUMNS = ["tn", "fp", "fn", "tp"]
RATE_METRICS = ["accuracy_pct", "precision_true", "recall_true", "f1"]
ERROR_METRICS = ["kappa", "mae", "rmse", "rae_pct", "rrse_pct"]

_VALID_PREDICTION_SQL = "label IS NOT NULL AND p_true BETWEEN 0 AND 1"


def is_predicted_related() -> Column:
    """Return whether ``p_true`` exceeds the decision threshold. Equality predicts unrelated."""
    return F.col("p_true") > DECISION_THRESHOLD


def with_outcome(predictions: DataFrame) -> DataFrame:
    """Add ``outcome``: TP, FP, TN or FN, or null unless there is a label and a valid ``p_true``."""
    outcome = F.when(is_predicted_related(), F.expr("if(label, 'TP', 'FP')")).otherwise(
        F.expr("if(label, 'FN', 'TN')")
    )
    return predictions.withColumn(
        "outcome", F.when(F.expr(_VALID_PREDICTION_SQL), outcome)
    )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a label and a ``p_true`` in [0, 1], and add ``outcome``."""
    return with_outcome(predictions.filter(_VALID_PREDICTION_SQL))


def count_outcomes(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate confusion counts and error sums per group. These are additive across subsets.

    ``n_rows`` and ``positives`` cover all rows; confusion counts and errors cover only valid rows.
    """
    error = "if(outcome IS NULL, 0D, p_true - double(label))"
    agg_exprs = [
        "count(*) AS n_rows",
        "count_if(label) AS positives",
        *[
            f"count_if(outcome = '{name.upper()}') AS {name}"
            for name in CONFUSION_COLUMNS
        ],
        f"sum(abs({error})) AS absolute_error",
        f"sum({error} * {error}) AS squared_error",
    ]
    return with_outcome(predictions).groupBy(*by).agg(*map(F.expr, agg_exprs))


def with_rates(confusion_counts: DataFrame) -> DataFrame:
    """Add ``n_scored`` and the ``RATE_METRICS`` to a DataFrame with the four confusion counts."""
    f1 = ieee.divide("2 * precision_true * recall_true", "precision_true + recall_true")
    return confusion_counts.selectExpr(
        "*",
        "tn + fp + fn + tp AS n_scored",
        f"{ieee.divide('100D * (tp + tn)', 'n_scored')} AS accuracy_pct",
        f"{ieee.divide('tp', 'tp + fp')} AS precision_true",
        f"{ieee.divide('tp', 'tp + fn')} AS recall_true",
        f"{f1} AS f1",
    )


def score(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``count_outcomes`` aggregates, ``RATE_METRICS`` and ``ERROR_METRICS`` per group.

    Relative errors use a baseline that always predicts the class prior (the fraction related).
    """
    kappa = ieee.divide(
        "2 * (double(tp) * tn - double(fp) * fn)",
        "double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn)",
    )
    return with_rates(count_outcomes(predictions, by)).selectExpr(
        "*",
        f"{kappa} AS kappa",
        f"{ieee.divide('tp + fn', 'n_scored')} AS prior",
        f"{ieee.divide('absolute_error', 'n_scored')} AS mae",
        f"sqrt({ieee.divide('squared_error', 'n_scored')}) AS rmse",
        f"{ieee.divide('100 * mae', '2 * prior * (1 - prior)')} AS rae_pct",
        f"{ieee.divide('100 * rmse', 'sqrt(prior * (1 - prior))')} AS rrse_pct",
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four ``actual``, ``predicted``, ``n_rows`` rows per group, including zero counts."""
    stack_expr = (
        "stack(4, false, false, tn, false, true, fp, true, false, fn, true, true, tp)"
    )
    counts = count_outcomes(predictions, by)
    return counts.selectExpr(*by, f"{stack_expr} AS (actual, predicted, n_rows)")


def get_most_confident(
    predictions: DataFrame, by: Sequence[str], key: str, k: int
) -> DataFrame:
    """Return the ``k`` most confident valid rows per group and outcome, with ``rank_no``."""
    sort_key = F.when(is_predicted_related(), -F.col("p_true")).otherwise(
        F.col("p_true")
    )
    return top_k_per_group(
        filter_valid_predictions(predictions), [*by, "outcome"], [sort_key, key], k
    )


def compute_calibration(
    predictions: DataFrame, by: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute mean ``p_true`` and the fraction of related rows per group and equal-width bin."""
    bin_no = F.expr(f"least(int(p_true * {n_bins}), {n_bins - 1}) AS bin_no")
    return (
        filter_valid_predictions(predictions)
        .groupBy(*by, bin_no)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("p_true").alias("mean_p_true"),
            F.expr("avg(double(label)) AS related_share"),
        )
    )


def compute_roc_auc(df: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Compute ``n_related``, ``n_unrelated`` and the exact ROC ``auc`` of a score per group.

    The AUC is the fraction of (related, unrelated) row pairs that the score ranks correctly,
    with ties counting as half. It is null unless both classes are present.
    """
    label_counts = _count_labels_by_score(df, by, score_col)
    cumulative = add_running_totals(
        label_counts, by, [score_col], {"so_far": F.col("n_unrelated")}
    )
    u_statistic = "sum(n_related * (so_far - n_unrelated / 2))"
    return cumulative.groupBy(*by).agg(
        F.sum("n_related").alias("n_related"),
        F.sum("n_unrelated").alias("n_unrelated"),
        F.expr(
            f"try_divide({u_statistic}, double(sum(n_related)) * sum(n_unrelated)) AS auc"
        ),
    )


def threshold_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per group with each ``p_true`` as an inclusive threshold.

    ``is_best`` marks the threshold with the highest F1. Ties go to the highest threshold.
    """
    label_counts = _count_labels_by_score(
        filter_valid_predictions(predictions), by, "p_true"
    )
    count_cols = {"tp": F.col("n_related"), "fp": F.col("n_unrelated")}
    curve = materialize(
        add_running_totals(label_counts, by, [F.desc("p_true")], count_cols).selectExpr(
            *by,
            "p_true AS threshold",
            "tp",
            "fp",
            "tp / (tp + fp) AS precision_true",
            f"{ieee.divide('tp', 'tp_total')} AS recall_true",
            "2 * tp / (tp + fp + tp_total) AS f1",
        )
    )
    best = materialize(
        curve.groupBy(*by).agg(F.max(F.struct("f1", "threshold")).alias("best"))
    )
    return curve.join(best, list(by)).selectExpr(
        *curve.columns, "threshold = best.threshold AS is_best"
    )


def _count_labels_by_score(
    df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    return df.groupBy(*by, score_col).agg(
        F.expr("count_if(label) AS n_related"),
        F.expr("count_if(NOT label) AS n_unrelated"),
    )
