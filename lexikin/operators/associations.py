"""Measures of association strength between a lexeme and a feature.

A measure is a SQL expression over the counts ``count_lf``, ``count_l``, ``count_f``,
``count_all_l`` and ``count_all_f``, and over the columns in ``PROBABILITIES``. Pass a custom
mapping to ``measure_associations`` to compute other measures.
"""

from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.operators.counts import Counts, Totals
from lexikin.sources.scratch import materialize

# The joint probability is relative to all tokens, so that it equals p_l * p_f_given_l.
PROBABILITIES = {
    "p_l": ieee.divide("count_l", "count_all_l"),
    "p_f": ieee.divide("count_f", "count_all_f"),
    "p_f_given_l": ieee.divide("count_lf", "count_l"),
    "p_lf": ieee.divide("count_lf", "count_all_l"),
}

PMI = ieee.log2(ieee.divide("p_lf", "p_l * p_f"))

ASSOCIATIONS = {
    "freq": "count_lf",
    "prob": "p_f_given_l",
    "pmi": PMI,
    "ttest": ieee.divide("p_lf - p_l * p_f", "sqrt(p_l * p_f)"),
}

EXTRA_ASSOCIATIONS = {
    "ppmi": f"greatest({ieee.finite_or(PMI, '0')}, 0)",
    "local_mi": f"count_lf * {PMI}",
    "count_dice": ieee.divide("2 * double(count_lf)", "double(count_l) + count_f"),
}


def with_lexeme_counts(pairs: DataFrame, lexemes: DataFrame) -> DataFrame:
    """Join each co-occurrence with the ``count_l`` of its lexeme."""
    return pairs.join(lexemes, "lexeme").select(*pairs.columns, "count_l")


def with_feature_counts(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Join each co-occurrence with the ``count_f`` of its feature."""
    join_keys = [name for name in features.columns if name != "count_f"]
    return pairs.join(features, join_keys).select(*pairs.columns, "count_f")


def join_counts(counts: Counts) -> DataFrame:
    """Join the co-occurrence counts with their lexeme and feature counts."""
    return with_feature_counts(
        with_lexeme_counts(counts.pairs, counts.lexemes), counts.features
    )


def with_probabilities(joined: DataFrame, totals: Totals) -> DataFrame:
    """Add both corpus totals and the ``PROBABILITIES`` columns to the joined counts."""
    constants = {
        name: F.lit(total).cast("bigint") for name, total in asdict(totals).items()
    }
    probabilities = {name: F.expr(formula) for name, formula in PROBABILITIES.items()}
    return joined.withColumns(constants).withColumns(probabilities)


def apply_measures(
    joined: DataFrame, totals: Totals, measures: Mapping[str, str] = ASSOCIATIONS
) -> DataFrame:
    """Replace the three count columns with one double column per measure."""
    key_columns = [
        name
        for name in joined.columns
        if name not in ("count_lf", "count_l", "count_f")
    ]
    measure_columns = [
        F.expr(f"double({formula})").alias(name) for name, formula in measures.items()
    ]
    return with_probabilities(joined, totals).select(*key_columns, *measure_columns)


def measure_associations(
    counts: Counts, measures: Mapping[str, str] = ASSOCIATIONS
) -> DataFrame:
    """Return one row per lexeme-feature pair, with a column for each measure."""
    return apply_measures(join_counts(counts), counts.totals, measures)


def filter_lexemes(counts: Counts, vocabulary: DataFrame) -> Counts:
    """Keep only the lexemes in ``vocabulary``. Their association values are unaffected."""
    filtered_lexemes = counts.lexemes.join(vocabulary, "lexeme", "left_semi")
    return replace(counts, lexemes=materialize(filtered_lexemes))


def drop_rare_features(counts: Counts, min_count: int) -> Counts:
    """Drop features with ``count_f`` below ``min_count``. Other associations are unaffected."""
    return replace(
        counts, features=counts.features.filter(F.col("count_f") >= min_count)
    )
