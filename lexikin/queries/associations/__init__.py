"""Queries for association measures between lexemes and their features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lexikin.functions import ieee
from lexikin.functions.columns import round_for_ranking
from lexikin.operators import associations, contexts, counts
from lexikin.operators.associations import measure_associations
from lexikin.operators.ordering import top_k_per_group
from lexikin.queries import inputs
from lexikin.sources.tables import read_table


def assoc_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the frequency, probability, PMI and t-test for each lexeme-feature pair."""
    stages = inputs.stages(spark, output)
    stages.count_all(inputs.load_observations(spark, data_dir))
    stages.join_lexeme_counts()
    return stages.measure_associations()


def assoc_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three counts and four probabilities used to compute each association."""
    corpus_counts = inputs.load_corpus_counts(spark, data_dir)
    joined = associations.join_counts(corpus_counts)
    return associations.with_probabilities(joined, corpus_counts.totals).select(
        *joined.columns, *associations.PROBABILITIES
    )


def custom_assoc(
    spark: SparkSession,
    data_dir: str,
    measures: Mapping[str, str] = associations.EXTRA_ASSOCIATIONS,
) -> DataFrame:
    """Compute named formulas over the counts; by default positive PMI, local MI and Dice."""
    return measure_associations(inputs.load_corpus_counts(spark, data_dir), measures)


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List each lexeme's top ``k`` features by frequency, by PMI and by t-test."""
    scores = inputs.associations(spark, data_dir).unpivot(
        ["lexeme", "feature"], ["freq", "pmi", "ttest"], "association", "score"
    )
    group_by = ["lexeme", "association"]
    order_by = [round_for_ranking("score").desc(), "feature"]
    top_scores = top_k_per_group(
        scores.filter(ieee.is_finite("score")), group_by, order_by, k
    )
    return top_scores.select(*group_by, "rank_no", "feature", "score")


def two_way_assoc_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the associations using both a word's heads and its dependents as context."""
    bidirectional_counts = contexts.count_both_directions(
        inputs.load_observations(spark, data_dir)
    )
    return measure_associations(bidirectional_counts)


def text_assoc_measures(
    spark: SparkSession, data_dir: str, lang: str = "en"
) -> DataFrame:
    """Compute the associations from plain-text documents, with neighbouring words as features."""
    documents = read_table(spark, data_dir, "documents")
    observations = contexts.extract_text_observations(
        documents.filter(documents.lang == lang)
    )
    return measure_associations(
        counts.split_combined_counts(counts.aggregate_counts(observations))
    )
