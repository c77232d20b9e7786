"""Small column helpers shared by the operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 9


def split_fields(text: Column | str, separator: str) -> Column:
    """Split on a single character, dropping trailing empty fields."""
    return F.split(F.rtrim(text, F.lit(separator)), separator)


def lower_case(text: Column | str) -> Column:
    """Lowercase using Unicode's default case mapping, regardless of the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    When Catalyst pushes a filter below a projection, it inlines the projected expression at every
    reference. A single-row generator acts as a barrier to that predicate pushdown.
    """
    return F.explode(F.array(value))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large array literal, sent to the JVM as one string that the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def checked_sum(count: Column | str) -> Column:
    """Sum non-null counts, raising on 64-bit overflow even when ANSI mode is off."""
    return F.coalesce(
        F.try_sum(count), F.raise_error("A sum of counts does not fit in 64 bits")
    )


def round_for_ranking(score: Column | str) -> Column:
    """Round a score so that floating-point summation order cannot affect ties or thresholds."""
    return F.round(score, RANKING_DECIMALS)
