"""Counting lexemes, features and their co-occurrences.

All counts derive from *observations*: the tokens of valid lines, with identical tokens aggregated.
Their columns are:

- ``lexeme``, ``label`` and ``feature``: the token's stem, its label, and the two concatenated
- ``kept`` and ``head``: whether the token is a valid arc, and if so the stem of its head
- ``weight`` and ``n_tokens``: the summed ``total_count`` and the number of tokens aggregated

In a co-occurrence table, ``lexeme`` is the head and ``feature`` comes from the dependent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.functions.columns import checked_sum
from lexikin.functions.porter import stem
from lexikin.operators import arcs, dictionary
from lexikin.sources.scratch import materialize, materialize_partitions
from lexikin.sources.tables import COMPACT_CODEC

COMBINED_COUNTS_KEY = ("grain", "lexeme", "feature")
_GRAINS = ("pairs", "lexemes", "features", "count_all_l", "count_all_f")


@dataclass(frozen=True)
class Totals:
    """The total weight of all tokens and of all valid arcs in a corpus."""

    count_all_l: int = 0
    count_all_f: int = 0


@dataclass(frozen=True)
class Counts:
    """The materialized count tables of a corpus, sufficient to compute association measures."""

    pairs: DataFrame
    lexemes: DataFrame
    features: DataFrame
    totals: Totals


def extract_observations(
    lines: DataFrame, group_by: Sequence[str] = (), fold_case: bool = False
) -> DataFrame:
    """Extract observations from raw corpus lines, also grouping by the ``group_by`` columns."""
    tokens = arcs.explode_tokens(arcs.get_valid_lines(lines))
    aggregations = [
        checked_sum("total_count").alias("weight"),
        F.count("*").alias("n_tokens"),
    ]
    return aggregate_tokens(tokens, aggregations, group_by, fold_case)


def aggregate_tokens(
    tokens: DataFrame,
    aggregations: Sequence[Column],
    group_by: Sequence[str] = (),
    fold_case: bool = False,
) -> DataFrame:
    """Build observations from ``arcs.explode_tokens`` output using the given aggregations.

    Tokens are aggregated unstemmed and materialized. Each distinct word is then stemmed once, and
    that dictionary is joined back on the head word and on the token's own word. The join on
    ``word`` comes last and colocates each word's rows, so later aggregations by lexeme or feature
    shuffle few rows.
    """
    grouped_tokens = tokens.groupBy(*group_by, "word", "label", "head_word")
    token_counts = materialize(
        grouped_tokens.agg(*aggregations), compression=COMPACT_CODEC
    )
    words = token_counts.selectExpr("stack(2, word, head_word) AS word").dropna()
    stem_lookup = materialize(dictionary.build_dictionary(words, fold_case))
    return (
        token_counts.join(stem_lookup.toDF("head_word", "head"), "head_word", "left")
        .join(stem_lookup, "word")
        .select(*token_counts.columns, "lexeme", "head")
        .withColumns(
            {
                "head": F.coalesce("head", F.lit("")),
                "kept": F.isnotnull("head_word"),
                "feature": arcs.feature("lexeme", "label"),
            }
        )
        .drop("word", "head_word")
    )


def extract_parsed_observations(parsed_lines: DataFrame) -> DataFrame:
    """Extract observations from ``arcs.parse_lines`` output. Invalid arcs keep their ``head``."""
    tokens = parsed_lines.select(
        "*", F.posexplode("lexemes").alias("position", "lexeme")
    )
    return (
        tokens.groupBy(
            "lexeme",
            F.expr("features[position] AS feature"),
            F.expr("get(lexemes, heads[position] - 1) AS head"),
        )
        .agg(checked_sum("total_count").alias("weight"), F.count("*").alias("n_tokens"))
        .withColumn("label", F.expr("substring(feature, length(lexeme) + 2)"))
        .withColumn("kept", arcs.is_valid_arc(F.col("head"), F.col("feature")))
    )


def count_words(lines: DataFrame) -> DataFrame:
    """Return one row per distinct unstemmed token word, with its ``lexeme`` and ``weight``."""
    return (
        arcs.explode_tokens(arcs.get_valid_lines(lines))
        .groupBy("word")
        .agg(checked_sum("total_count").alias("weight"))
        .withColumn("lexeme", stem("word"))
    )


def count_pairs(observations: DataFrame) -> DataFrame:
    """Compute ``count_lf``: how often each lexeme occurs as the head of each feature."""
    return (
        observations.filter("kept")
        .groupBy(F.col("head").alias("lexeme"), "feature")
        .agg(checked_sum("weight").alias("count_lf"))
    )


def count_features(pairs: DataFrame) -> DataFrame:
    """Compute ``count_f``: how often each feature occurs across all lexemes."""
    return pairs.groupBy("feature").agg(checked_sum("count_lf").alias("count_f"))


def count_lexemes(weighted_lexemes: DataFrame) -> DataFrame:
    """Compute ``count_l``: how often each lexeme occurs, from observations or ``count_words``."""
    return weighted_lexemes.groupBy("lexeme").agg(
        checked_sum("weight").alias("count_l")
    )


def sum_counts(counts: DataFrame, column: str) -> int:
    """Return the sum of a count column, or 0 if there are no rows."""
    total = F.when(F.count("*") > 0, checked_sum(column)).otherwise(0)
    return counts.agg(total).first()[0]


def aggregate_counts(observations: DataFrame) -> DataFrame:
    """Compute the three count tables and both totals in one aggregation, tagged by ``grain``.

    The result is additive: to merge two corpora, sum their counts by ``COMBINED_COUNTS_KEY``.
    """
    grains_sql = """
        stack(5,
            true, 'lexemes',     lexeme, null,
            true, 'count_all_l', null,   null,
            kept, 'pairs',       head,   feature,
            kept, 'features',    null,   feature,
            kept, 'count_all_f', null,   null
        ) AS (counted, grain, lexeme, feature)
    """
    return (
        observations.selectExpr("weight", "n_tokens", grains_sql)
        .filter("counted")
        .groupBy(*COMBINED_COUNTS_KEY)
        .agg(checked_sum("weight").alias("weight"), F.sum("n_tokens").alias("n_tokens"))
    )


def split_combined_counts(combined_counts: DataFrame) -> Counts:
    """Materialize combined counts as separate tables. Extra columns stay on the pairs table."""
    pairs, lexemes, features, lexeme_total, feature_total = materialize_partitions(
        combined_counts.drop("n_tokens"), "grain", _GRAINS, compression=COMPACT_CODEC
    )
    totals = lexeme_total.selectExpr("'count_all_l'", "weight").union(
        feature_total.selectExpr("'count_all_f'", "weight")
    )
    return Counts(
        pairs=pairs.withColumnRenamed("weight", "count_lf"),
        lexemes=lexemes.selectExpr("lexeme", "weight AS count_l"),
        features=features.selectExpr("feature", "weight AS count_f"),
        totals=Totals(**dict(totals.collect())),
    )


def count_corpus(lines: DataFrame, fold_case: bool = False) -> Counts:
    """Compute all counts for a corpus in a single pass over its lines."""
    return split_combined_counts(
        aggregate_counts(extract_observations(lines, fold_case=fold_case))
    )
