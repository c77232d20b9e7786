"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A text's utility is linear in its features, and the probability that one text is preferred to
another is the sigmoid of their utility difference. The weights are fitted on a bounded sample of
labelled documents. Preferences only determine utilities up to a constant, so the threshold between
high and low quality is chosen afterwards, as a quantile of the utilities of all documents.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.llm.quality_features import WORD_HASH_BUCKETS, Features
from lexikin.llm.texts import (
    select_id_and_text,
    to_list_array,
    map_slices,
    iter_slices,
    text_column,
)
from lexikin.sources.scratch import materialize

SAMPLE_PER_LABEL = 4_000
PAIRS_PER_DOCUMENT = 16
L2_PENALTY = 1e-3
MAX_NEWTON_ITERATIONS = 25
MIN_SCORE = 0.3

# Utilities are clipped and binned to bound the histogram size. Quantiles are exact on this grid.
MAX_UTILITY = 64
BINS_PER_UNIT = 256

_MAX_CG_ITERATIONS = 30
_GRADIENT_TOLERANCE = 1e-4

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRanking:
    """Fitted weights, a corpus's materialized utilities, and the rejection threshold ``cut``."""

    weights: np.ndarray
    utilities: DataFrame
    cut: float
    reject_share: float

    def scores(self, min_score: float = MIN_SCORE) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and ``utility`` for each ranked row.

        The score is the probability of being preferred to a fixed, hypothetical reference text,
        calibrated so that a document at the threshold scores ``min_score``. ``predicted`` is 1 at
        or above that score.
        """
        odds_against = F.exp(self.cut - F.col("utility")) * (1 - min_score)
        score = min_score / (min_score + odds_against)
        predicted = (score >= min_score).cast("int")
        return self.utilities.select(
            "doc_id", score.alias("score"), predicted.alias("predicted"), "utility"
        )

    def keep_ranked(self, documents: DataFrame) -> DataFrame:
        """Filter already ranked documents like ``keep``, reusing their materialized utilities.

        The rejected rows grow with the corpus, so they are never broadcast. The anti join on id and
        text hash uses a shuffle hash join, which avoids sorting the texts.
        """
        rejected_keys = self.utilities.filter(F.col("utility") < self.cut).select("key")
        keyed = documents.select(_row_key(), F.struct("*").alias("document"))
        accepted = keyed.join(
            materialize(rejected_keys.distinct()).hint("shuffle_hash"),
            "key",
            "left_anti",
        )
        return accepted.select("document.*")

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the documents at or above the threshold, with all columns and without a shuffle."""
        return documents.filter(utility(self.weights) >= self.cut)


def rank_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_per_label: int = SAMPLE_PER_LABEL,
    seed: int = 0,
    max_steps: int = MAX_NEWTON_ITERATIONS,
) -> QualityRanking:
    """Train on ``labels`` (``doc_id``, ``quality``) and rank every document.

    Up to ``sample_per_label`` documents are sampled per label and paired, with quality 1 preferred
    to quality 0. The threshold is the ``reject_share`` quantile of all documents' utilities; by
    default it is the quantile that best agrees with all the labels. Identical texts get the same
    result.

    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored.
    Unless both classes are present there are no training pairs, and all documents pass unless every
    label is 0. Null and empty texts, duplicate rows and rows without an id are ranked like any
    other. A task needs memory for about 30 times the size of the longest text.
    """
    texts = select_id_and_text(documents)
    labels = materialize(
        labels.selectExpr("bigint(doc_id)", "int(quality)")
        .filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    positives, negatives = _sample_by_label(texts, labels, sample_per_label, seed)
    rng = np.random.default_rng(seed)
    n_pairs = (
        PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    winners = rng.permutation(n_pairs) % max(len(positives), 1)
    losers = rng.permutation(n_pairs) % max(len(negatives), 1) + len(positives)
    features = _to_features(pa.concat_tables([positives, negatives]))
    weights = fit_pairwise_ranker(features, winners, losers, max_steps)
    utilities = materialize(
        texts.select("doc_id", _row_key(), utility(weights).alias("utility"))
    )
    return QualityRanking(
        weights, utilities, *_find_quantile_threshold(utilities, labels, reject_share)
    )


def utility(weights: np.ndarray) -> Column:
    """Return a column with the utility of ``text`` under the fitted weights."""

    @F.arrow_udf("double")
    def text_utility(texts: pa.Array) -> pa.Array:
        batches = iter_slices(pa.record_batch({"text": texts}))
        utilities = [Features.of(batch["text"]).times(weights) for batch in batches]
        return pa.array(np.concatenate([[], *utilities]))

    return text_utility(text_column())


def fit_pairwise_ranker(
    features: Features,
    winners: np.ndarray,
    losers: np.ndarray,
    max_steps: int = MAX_NEWTON_ITERATIONS,
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised logistic loss on pairwise feature differences.

    The differences are never built explicitly: each step works on the per-document features. Logs
    a warning if Newton's method has not converged after ``max_steps`` steps.
    """
    n_texts, n_statistics = features.statistics.shape
    weights = np.zeros(WORD_HASH_BUCKETS + n_statistics)
    if not len(winners):
        return weights
    std = np.maximum(features.statistics.std(axis=0), 0.01)
    scaled = replace(features, statistics=features.statistics / std)

    def margins(direction: np.ndarray) -> np.ndarray:
        utilities = scaled.times(direction)
        return utilities[winners] - utilities[losers]

    def mean_difference(pair_weights: np.ndarray) -> np.ndarray:
        text_weights = np.bincount(winners, pair_weights, n_texts) - np.bincount(
            losers, pair_weights, n_texts
        )
        return scaled.summed(text_weights / len(winners))

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -margins(w)).mean() + L2_PENALTY / 2 * (w @ w)

    for n_steps in range(max_steps + 1):
        error_probs = np.exp(-np.logaddexp(0, margins(weights)))
        neg_gradient = mean_difference(error_probs) - L2_PENALTY * weights
        if np.linalg.norm(neg_gradient) < _GRADIENT_TOLERANCE:
            break
        if n_steps == max_steps:
            _logger.warning(
                "The quality weights had not converged after %d steps", max_steps
            )
            break
        curvature = error_probs * (1 - error_probs)
        step = _solve_conjugate_gradient(
            lambda v: mean_difference(curvature * margins(v)) + L2_PENALTY * v,
            neg_gradient,
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    weights[WORD_HASH_BUCKETS:] /= std
    return weights


def _row_key() -> Column:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_column()).alias("hash")).alias("key")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_CG_ITERATIONS):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _sample_by_label(
    texts: DataFrame, labels: DataFrame, sample_per_label: int, seed: int
) -> list[pa.Table]:
    """Return the features of a positive and a negative sample, each sorted by ``doc_id``.

    Each sample holds at most ``sample_per_label`` documents.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    matched_labels = materialize(
        labels.join(texts.select("doc_id").distinct(), "doc_id")
    )
    positives, negatives = (
        matched_labels.filter(f"quality = {q}")
        .orderBy(sample_key)
        .limit(sample_per_label)
        for q in (1, 0)
    )
    sampled_texts = texts.join(F.broadcast(positives.union(negatives)), "doc_id")

    def extract_features(batch: pa.RecordBatch) -> dict:
        features = Features.of(batch["text"])
        return {
            "quality": batch["quality"],
            "doc_id": batch["doc_id"],
            "statistics": list(features.statistics),
            "slots": to_list_array(features.slots.astype(np.int32), features.n_slots),
            "amounts": to_list_array(
                features.amounts.astype(np.float32), features.n_slots
            ),
        }

    schema = (
        "quality double, doc_id long,"
        " statistics array<double>, slots array<int>, amounts array<float>"
    )
    deduplicated = (
        map_slices(sampled_texts, extract_features, schema)
        .groupBy("quality", "doc_id")
        .agg(F.expr("min(struct(statistics, slots, amounts)) AS features"))
    )
    sample = (
        deduplicated.select("quality", "doc_id", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    return [sample.filter(pc.field("quality") == q) for q in (1, 0)]


def _to_features(sample: pa.Table) -> Features:
    if not len(sample):
        return Features.of(pa.array([""]))
    statistics, slots, amounts = (
        pc.list_flatten(sample[name]).to_numpy()
        for name in ("statistics", "slots", "amounts")
    )
    n_slots = pc.list_value_length(sample["slots"]).to_numpy()
    return Features(
        statistics.reshape(len(sample), -1), slots.astype(np.int64), amounts, n_slots
    )


def _find_quantile_threshold(
    utilities: DataFrame, labels: DataFrame, reject_share: float | None
) -> tuple[float, float]:
    """Return the threshold, midway between two non-empty bins, and the fraction of rows below it."""
    clipped_utility = F.expr(f"least(greatest(utility, -{MAX_UTILITY}), {MAX_UTILITY})")
    label_balance = F.expr("count_if(quality = 1) - count_if(quality = 0)")
    histogram = (
        utilities.join(labels, "doc_id", "left")
        .groupBy(F.round(clipped_utility * BINS_PER_UNIT) / BINS_PER_UNIT)
        .agg(F.count("*"), label_balance, F.min("utility"), F.max("utility"))
        .collect()
    )
    if not histogram:
        return 0.0, 0.0
    bin_centres, n_documents, net_positives, bin_mins, bin_maxes = np.array(
        sorted(histogram), float
    ).T
    thresholds = np.r_[
        bin_mins[0] - 1, (bin_centres[1:] + bin_centres[:-1]) / 2, bin_maxes[-1] + 1
    ]
    reject_shares = np.r_[0, np.cumsum(n_documents)] / n_documents.sum()
    if reject_share is None:
        errors = np.r_[0, np.cumsum(net_positives)]
        best_indices = np.flatnonzero(errors == errors.min())
        reject_share = (
            reject_shares[best_indices[len(best_indices) // 2]]
            if net_positives.min() < 0
            else 0
        )
    threshold_index = (
        np.searchsorted(reject_shares, max(reject_share, 0), side="right") - 1
    )
    return float(thresholds[threshold_index]), float(reject_shares[threshold_index])
