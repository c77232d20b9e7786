"""Usage over time, computed from the ``year,count`` entries of the corpus lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.functions.columns import checked_sum, evaluate_once
from lexikin.functions.porter import stem
from lexikin.operators import arcs
from lexikin.operators.counts import aggregate_tokens
from lexikin.sources.scratch import materialize


def count_by_decade(lines: DataFrame) -> DataFrame:
    """Return ``count_l`` per lexeme and ``decade``, with its ``share`` of the decade's tokens."""
    year_entries = evaluate_once(arcs.parse_year_entries("years"))
    dated_lines = arcs.get_valid_lines(lines).withColumn("entries", year_entries)
    counts = materialize(
        arcs.explode_tokens(dated_lines)
        .select("word", F.inline("entries"))
        .groupBy("word", F.expr("year - year % 10 AS decade"))
        .agg(checked_sum("count").alias("count_l"))
        .groupBy(stem("word").alias("lexeme"), "decade")
        .agg(checked_sum("count_l").alias("count_l"))
    )
    # Years have four digits, so there are at most 1,000 decade totals to broadcast.
    totals = F.broadcast(
        counts.groupBy("decade").agg(F.expr("sum(double(count_l)) AS total"))
    )
    return counts.join(totals, "decade").selectExpr(
        *counts.columns, f"{ieee.divide('count_l', 'total')} AS share"
    )


def compare_periods(lines: DataFrame, split_year: int) -> DataFrame:
    """Compute the cosine similarity of each lexeme's early and late feature vectors.

    The late period starts at ``split_year``. Only lexemes with features in both periods are kept.
    """
    dated_lines = (
        arcs.get_valid_lines(lines)
        .withColumn("entries", evaluate_once(arcs.parse_year_entries("years")))
        .withColumns(
            {
                "early": _count_between(0, split_year),
                "late": _count_between(split_year, 10_000),
            }
        )
    )
    period_sums = [checked_sum(period).alias(period) for period in ("early", "late")]
    tokens = arcs.explode_tokens(dated_lines).filter("head_word IS NOT NULL")
    norm_product = "sqrt(sum(pow(early, 2))) * sqrt(sum(pow(late, 2)))"
    return (
        aggregate_tokens(tokens, period_sums)
        .groupBy("head", "feature")
        .agg(*period_sums)
        .groupBy(F.col("head").alias("lexeme"))
        .agg(
            F.expr("count_if(early > 0) AS n_early"),
            F.expr("count_if(late > 0) AS n_late"),
            F.expr("count_if(early > 0 AND late > 0) AS n_shared"),
            F.expr(f"try_divide(sum(double(early) * late), {norm_product}) AS cosine"),
        )
        .filter("n_early > 0 AND n_late > 0")
    )


def _count_between(start_year: int, end_year: int) -> Column:
    in_range = f"entry.year >= {start_year} AND entry.year < {end_year}"
    return F.expr(
        f"aggregate(entries, 0L, (sum, entry) -> sum + if({in_range}, entry.count, 0))"
    )
