"""Collocation ranking: find phrases that are frequent relative to their constituent parts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.llm.phrases import PhraseCounts
from lexikin.operators.joins import lookup_join
from lexikin.operators.ordering import add_running_totals
from lexikin.sources.scratch import materialize

SCORE_SCALE = 1_000_000

_SCORE_SQL = (
    f"{SCORE_SCALE} * count::decimal(19) * count::decimal(19)"
    " div (left_count::decimal(19) * right_count::decimal(19))"
)


def rank_collocations(
    counts: PhraseCounts, absorbing_percent: int = 50, top: int | None = None
) -> DataFrame:
    """Rank the multi-word phrases of each language, optionally keeping only the ``top`` ranks.

    Each two-way split of a phrase scores ``SCORE_SCALE * count^2 / (left_count * right_count)``,
    rounded down and exact for counts under 10^16. The phrase's ``score`` is that of its
    lowest-scoring split, with ties going to the first. A phrase is dropped if a longer phrase
    containing it has at least ``absorbing_percent`` percent of its count. The 1-based ``rank``
    orders by descending score, descending count, then the phrase's bytes. Each row also has the
    ``total`` word count of its ``lang``. Ranking is distributed, so no single task has to rank an
    entire language. The result is empty if there are no phrases.
    """
    candidates = counts.phrases.filter("n_words > 1")
    scored = _find_weakest_splits(
        _drop_subsumed_phrases(candidates, absorbing_percent), counts.phrases
    )
    sort_order = [F.desc("score"), F.desc("count"), "phrase"]
    ranked = add_running_totals(
        materialize(scored), ["lang"], sort_order, {"rank": F.lit(1)}
    )
    top_ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
    return top_ranked.join(counts.totals, "lang").select(
        "lang", "rank", "phrase", "count", "left_count", "right_count", "total", "score"
    )


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop the candidates subsumed by a longer phrase and materialize the result.

    Only one-word extensions are checked, since the most frequent containing phrase is among them.
    """
    subphrases_sql = "stack(2, substring_index(phrase, ' ', n), substring_index(phrase, ' ', -n)) AS phrase"
    extension_counts = (
        candidates.filter("n_words > 2")
        .withColumn("n", F.col("n_words") - 1)
        .selectExpr("lang", "count", subphrases_sql)
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    not_subsumed = F.isnull("longer_count") | (
        100 * F.col("longer_count") < threshold_percent * F.col("count")
    )
    return materialize(
        candidates.join(extension_counts, ["lang", "phrase"], "left").filter(
            not_subsumed
        )
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    parts_sql = """
        stack(2,
            true,  substring_index(phrase, ' ', cut),
            false, substring_index(phrase, ' ', cut - n_words)
        ) AS (is_left, part)
    """
    splits = candidates.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    parts = splits.selectExpr("lang", "phrase", "count", "cut", parts_sql)
    part_counts = phrases.selectExpr("lang", "phrase AS part", "count AS part_count")
    return (
        lookup_join(parts, part_counts, ["lang", "part"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(
            F.expr("max(if(is_left, part_count, null)) AS left_count"),
            F.expr("max(if(is_left, null, part_count)) AS right_count"),
        )
        .groupBy("lang", "phrase", "count")
        .agg(
            F.expr(
                f"min(struct({_SCORE_SQL} AS score, cut, left_count, right_count)) AS weakest"
            )
        )
        .select("lang", "phrase", "count", "weakest.*")
    )
