"""Similarity-based smoothing of probabilities for combinations unseen in the corpus.

Implements the estimate of Dagan, Lee and Pereira, "Similarity-based models of word cooccurrence
probabilities", 1999: the mean of the neighbours' probabilities, weighted by their similarity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.operators.joins import lookup_join
from lexikin.sources.scratch import materialize


def estimate_from_neighbours(
    combinations: DataFrame, thesaurus: DataFrame, associations: DataFrame
) -> DataFrame:
    """Add ``n_neighbours``, ``n_support`` and ``p_similar`` to materialized combinations.

    A combination is a distinct ``lexeme`` and ``feature``. A neighbour supports it if it has a
    finite ``prob`` for the feature in ``associations``. The estimate is null if there are no
    neighbours, and 0 if none of them supports it. Each combination costs one lookup per neighbour;
    no vectors are replicated.
    """
    neighbour_lists = materialize(
        thesaurus.groupBy("lexeme").agg(
            F.expr("collect_list(struct(neighbour, cosine)) AS listed")
        )
    )
    finite_df = associations.filter(ieee.is_finite("prob"))
    probabilities = materialize(
        finite_df.selectExpr("lexeme AS neighbour", "feature", "prob")
    )
    return (
        lookup_join(combinations, neighbour_lists, ["lexeme"], "left")
        .select(*combinations.columns, F.inline_outer("listed"))
        .withColumn("neighbour", F.coalesce("neighbour", "lexeme"))
        .join(probabilities, ["neighbour", "feature"], "left")
        .groupBy(*combinations.columns)
        .agg(
            F.expr("int(count(cosine)) AS n_neighbours"),
            F.expr("int(count(cosine * prob)) AS n_support"),
            F.expr("coalesce(sum(cosine * prob), 0) / sum(cosine) AS p_similar"),
        )
    )
