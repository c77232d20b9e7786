"""The gold standard: manually labeled word pairs, as tab-separated ``word, word, label`` lines."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.functions.columns import evaluate_once, lower_case, split_fields
from lexikin.functions.porter import stem

PAIR_KEY = ["l1", "l2"]

_logger = logging.getLogger(__name__)


def parse_gold(lines: DataFrame, fold_case: bool = False) -> DataFrame:
    """Parse each line with exactly three fields into ``line_no, w1, w2, l1, l2, related``.

    ``w1`` and ``w2`` are the original words and ``l1`` and ``l2`` their stems. A pair is related
    if its label is "true" (case-insensitive).
    """
    word_pairs = (
        _with_fields(lines)
        .filter("is_legal")
        .selectExpr(
            "line_no", "fields[0] AS w1", "fields[1] AS w2", "fields[2] AS label"
        )
    )
    stems = [stem(lower_case(word) if fold_case else word) for word in ("w1", "w2")]
    return word_pairs.withColumn("stems", evaluate_once(F.array(*stems))).select(
        "line_no",
        "w1",
        "w2",
        F.expr("stems[0] AS l1"),
        F.expr("stems[1] AS l2"),
        F.col("label").rlike(r"(?i)^true\z").alias("related"),
    )


def report_malformed_lines(lines: DataFrame) -> int:
    """Log and return the number of lines that ``parse_gold`` skips."""
    n_skipped = _with_fields(lines).filter("NOT is_legal").count()
    if n_skipped:
        _logger.warning(
            "Skipped %d gold lines that do not have three fields", n_skipped
        )
    return n_skipped


def get_distinct_pairs(gold: DataFrame) -> DataFrame:
    """Return the distinct ordered stem pairs."""
    return gold.select(*PAIR_KEY).distinct()


def get_first_labels(gold: DataFrame) -> DataFrame:
    """Deduplicate by ordered stem pair, keeping the words and label from its first line."""
    first_record = F.min_by(F.struct("w1", "w2", "related"), "line_no")
    return (
        gold.groupBy(*PAIR_KEY)
        .agg(first_record.alias("first"))
        .select(*PAIR_KEY, "first.*")
    )


def explode_pair_sides(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, one per ``side`` (1 or 2), with that side's ``lexeme``."""
    return pairs.selectExpr("*", "stack(2, 1, l1, 2, l2) AS (side, lexeme)")


def vocabulary(pairs: DataFrame) -> DataFrame:
    """Return the distinct lexemes on either side of the pairs."""
    return explode_pair_sides(pairs).select("lexeme").distinct()


def _with_fields(lines: DataFrame) -> DataFrame:
    split_lines = lines.withColumn("fields", evaluate_once(split_fields("line", "\t")))
    return split_lines.withColumn("is_legal", F.expr("size(fields) <=> 3"))
