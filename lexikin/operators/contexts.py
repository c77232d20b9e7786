"""Alternative word contexts: bidirectional dependencies and sliding windows over plain text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.functions.columns import checked_sum, evaluate_once
from lexikin.operators import arcs, counts
from lexikin.operators.counts import Counts, Totals
from lexikin.sources.scratch import materialize


def count_both_directions(observations: DataFrame) -> Counts:
    """Count both heads and dependents as features, distinguished by a ``direction`` column."""
    observations = materialize(observations)
    directions_sql = """
        stack(2, head, 'dependent', feature, lexeme, 'head', head_feature)
        AS (lexeme, direction, feature)
    """
    pairs = materialize(
        observations.filter("kept")
        .withColumn("head_feature", arcs.feature("head", "label"))
        .selectExpr(directions_sql, "weight")
        .filter("lexeme != ''")
        .groupBy("lexeme", "direction", "feature")
        .agg(checked_sum("weight").alias("count_lf"))
    )
    lexemes = materialize(counts.count_lexemes(observations))
    features = materialize(
        pairs.groupBy("direction", "feature").agg(
            checked_sum("count_lf").alias("count_f")
        )
    )
    totals = Totals(
        counts.sum_counts(lexemes, "count_l"), counts.sum_counts(features, "count_f")
    )
    return Counts(pairs, lexemes, features, totals)


def extract_text_observations(documents: DataFrame) -> DataFrame:
    """Extract observations from the ``text`` of documents that have no dependency parse.

    Words are runs of ASCII letters, lowercased. Each trigram is treated as a parsed fragment in
    which the middle word is the head of the other two, with the labels ``prev`` and ``next``.
    """
    words = F.expr("regexp_extract_all(text, '[A-Za-z]+', 0)")
    trigram_sql = """
        stack(3,
            words[i - 1], 'prev', words[i],
            words[i],     'ROOT', null,
            words[i + 1], 'next', words[i]
        ) AS (word, label, head_word)
    """
    tokens = (
        documents.select(evaluate_once(F.transform(words, lambda word: F.lower(word))))
        .toDF("words")
        .filter("size(words) >= 3")
        .selectExpr("words", "explode(sequence(1, size(words) - 2)) AS i")
        .selectExpr(trigram_sql)
    )
    aggregations = [F.count("*").alias(name) for name in ("weight", "n_tokens")]
    return counts.aggregate_tokens(tokens, aggregations)
