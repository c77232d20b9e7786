"""Compute similarity measures between the sparse vectors of word pairs.

Most measures sum over the union of two feature sets, but the union is not built. A feature missing
from one side contributes a term that depends only on the other lexeme. These one-sided terms are
summed once per lexeme, so each pair only processes its shared features and subtracts their
one-sided terms from the totals.

The subtraction suffers from catastrophic cancellation when two vectors are nearly identical. Such
pairs are detected, and only they are recomputed from fully aligned vectors.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.functions.measures import SIMILARITIES, Measure, PairSums, PairTerm, Term
from lexikin.operators.associations import (
    ASSOCIATIONS,
    apply_measures,
    measure_associations,
    filter_lexemes,
    with_lexeme_counts,
)
from lexikin.operators.counts import Counts
from lexikin.operators.gold import PAIR_KEY, explode_pair_sides
from lexikin.operators.vectors import (
    align_features,
    filter_vectors_by_pairs,
    join_shared_features,
    value_columns,
    join_pair_sides,
)
from lexikin.sources.scratch import materialize

SIMILARITY_COLUMNS = [
    f"{name}_{measure}" for name in ASSOCIATIONS for measure in SIMILARITIES
]

# A sum below this fraction of the subtracted amount has lost too much precision.
_CANCELLATION_LIMIT = 1e-5

_COUNT_COLUMNS = ["count_f", "count_lf", "count_l"]

# Takes the vector sizes and returns the ``join_shared_features`` rows for the pairs.
_SharedFeaturesFn = Callable[[DataFrame], DataFrame]


def compare_vectors(
    pairs: DataFrame, vectors: DataFrame, measures: Mapping[str, Measure] = SIMILARITIES
) -> DataFrame:
    """Apply each measure to each value column of the vectors, as ``<column>_<measure>``.

    The result is materialized and has one row per pair where at least one side has a vector.
    """
    return _compare(
        pairs, vectors, measures, partial(join_shared_features, pairs, vectors)
    )


def build_pair_vectors(
    pairs: DataFrame, counts: Counts, associations: Mapping[str, str] = ASSOCIATIONS
) -> DataFrame:
    """Build and materialize association vectors for only the lexemes that appear in the pairs."""
    return materialize(
        measure_associations(
            filter_lexemes(counts, explode_pair_sides(pairs)), associations
        )
    )


def compare_pairs(pairs: DataFrame, counts: Counts) -> DataFrame:
    """Compute the 24 ``SIMILARITY_COLUMNS`` for materialized pairs from corpus counts.

    To reduce shuffle size, the joined vectors carry raw counts instead of the much larger derived
    associations, and numeric feature IDs instead of feature names.
    """
    entries = with_lexeme_counts(
        counts.pairs, filter_lexemes(counts, explode_pair_sides(pairs)).lexemes
    )
    features = materialize(
        counts.features.withColumn("number", F.monotonically_increasing_id())
    )
    joined = entries.join(features, "feature")
    count_vectors = materialize(
        joined.selectExpr("lexeme", "number AS feature", *_COUNT_COLUMNS)
    )

    def measure_shared_features(sizes: DataFrame) -> DataFrame:
        df = join_shared_features(pairs, count_vectors, sizes)
        for side in (1, 2):
            side_counts = df.withColumnsRenamed(
                {f"{name}{side}": name for name in _COUNT_COLUMNS}
            )
            associations = apply_measures(side_counts, counts.totals)
            df = associations.withColumnsRenamed(
                {name: f"{name}{side}" for name in ASSOCIATIONS}
            )
        return df

    return _compare(
        pairs,
        apply_measures(count_vectors, counts.totals),
        SIMILARITIES,
        measure_shared_features,
    )


def compare_associations(pairs: DataFrame, associations: DataFrame) -> DataFrame:
    """Compute the 24 ``SIMILARITY_COLUMNS`` from materialized pair and association tables."""
    return compare_vectors(
        pairs, materialize(filter_vectors_by_pairs(pairs, associations))
    )


class _ExpressionAliases(dict[str, str]):
    """Maps each distinct SQL expression to a column alias, generated on first lookup."""

    def __init__(self, prefix: str):
        super().__init__()
        self._prefix = prefix

    def __missing__(self, sql: str) -> str:
        return self.setdefault(sql, f"{self._prefix}_{len(self)}_")

    def sums(self) -> list[Column]:
        return [F.expr(f"sum({sql}) AS {alias}") for sql, alias in self.items()]


@dataclass(frozen=True)
class _AggregationPlan:
    """The per-lexeme sums, per-pair sums, derived columns and precision checks for the measures."""

    per_lexeme: _ExpressionAliases = field(
        default_factory=lambda: _ExpressionAliases("whole")
    )
    per_pair: _ExpressionAliases = field(
        default_factory=lambda: _ExpressionAliases("shared")
    )
    derived: _ExpressionAliases = field(
        default_factory=lambda: _ExpressionAliases("derived")
    )
    losses: set[str] = field(default_factory=set)


@dataclass(frozen=True)
class _SharedFeatureSums(PairSums):
    column: str
    needs: _AggregationPlan

    def whole(self, side: int, term: Term) -> str:
        return f"coalesce({self.needs.per_lexeme[term(self.column)]}{side}, 0D)"

    def shared(self, term: PairTerm) -> str:
        return f"coalesce({self.needs.per_pair[term(f'{self.column}1', f'{self.column}2')]}, 0D)"

    def by_presence(
        self,
        both: PairTerm,
        only_first: Term | None = None,
        only_second: Term | None = None,
    ) -> str:
        partial_sums, subtracted = [], ["0D"]
        for side, term in ((1, only_first), (2, only_second)):
            if term is not None:
                has_unshared = f"n_features{side} > coalesce(n_shared, 0)"
                shared_sum = ieee.finite_or(
                    self.needs.per_pair[term(f"{self.column}{side}")], "0D"
                )
                unshared_sum = (
                    f"if({has_unshared}, {self.whole(side, term)} - {shared_sum}, 0D)"
                )
                partial_sums.append(self.needs.derived[unshared_sum])
                subtracted.append(f"if({has_unshared}, abs({shared_sum}), 0D)")
        partial_sums.append(self.shared(both))
        magnitude = " + ".join(f"abs({partial_sum})" for partial_sum in partial_sums)
        self.needs.losses.add(
            f"{magnitude} < {_CANCELLATION_LIMIT} * ({' + '.join(subtracted)})"
        )
        return f"({' + '.join(partial_sums)})"


@dataclass(frozen=True)
class _AlignedSums(PairSums):
    column: str
    terms: _ExpressionAliases

    def whole(self, side: int, term: Term) -> str:
        return self.terms[f"if(has{side}, {term(f'{self.column}{side}')}, 0D)"]

    def shared(self, term: PairTerm) -> str:
        return self.by_presence(term)

    def by_presence(
        self,
        both: PairTerm,
        only_first: Term | None = None,
        only_second: Term | None = None,
    ) -> str:
        col1, col2 = f"{self.column}1", f"{self.column}2"
        first_sql = only_first(col1) if only_first else "0D"
        second_sql = only_second(col2) if only_second else "0D"
        return self.terms[
            f"if(has1, if(has2, {both(col1, col2)}, {first_sql}), {second_sql})"
        ]


def _compare(
    pairs: DataFrame,
    vectors: DataFrame,
    measures: Mapping[str, Measure],
    shared: _SharedFeaturesFn,
) -> DataFrame:
    similarities = materialize(
        _compare_by_shared_features(pairs, vectors, measures, shared)
    )
    imprecise_pairs = similarities.filter("imprecise")
    if imprecise_pairs.isEmpty():
        return similarities.drop("imprecise")
    recomputed = materialize(_compare_aligned(imprecise_pairs, vectors, measures))
    return similarities.filter("NOT imprecise").drop("imprecise").union(recomputed)


def _compare_by_shared_features(
    pairs: DataFrame,
    vectors: DataFrame,
    measures: Mapping[str, Measure],
    shared: _SharedFeaturesFn,
) -> DataFrame:
    plan = _AggregationPlan()
    measure_exprs = _build_measure_expressions(
        vectors, measures, lambda column: _SharedFeatureSums(column, plan)
    )
    lexeme_sums = materialize(
        vectors.groupBy("lexeme").agg(
            F.count("*").alias("n_features"), *plan.per_lexeme.sums()
        )
    )
    pair_sums = (
        shared(lexeme_sums)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("n_shared"), *plan.per_pair.sums())
    )
    is_imprecise = (
        f"array_contains(array({', '.join(['false', *sorted(plan.losses)])}), true)"
    )
    return (
        join_pair_sides(pairs.select(*PAIR_KEY), lexeme_sums)
        .filter("n_features1 IS NOT NULL OR n_features2 IS NOT NULL")
        .join(pair_sums, PAIR_KEY, "left")
        .selectExpr("*", *[f"{sql} AS {alias}" for sql, alias in plan.derived.items()])
        .selectExpr(*PAIR_KEY, *measure_exprs, f"{is_imprecise} AS imprecise")
    )


def _compare_aligned(
    pairs: DataFrame, vectors: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    terms = _ExpressionAliases("sum")
    measure_exprs = _build_measure_expressions(
        vectors, measures, lambda column: _AlignedSums(column, terms)
    )
    pair_sums = align_features(pairs, vectors).groupBy(*PAIR_KEY).agg(*terms.sums())
    return pair_sums.selectExpr(*PAIR_KEY, *measure_exprs)


def _build_measure_expressions(
    vectors: DataFrame,
    measures: Mapping[str, Measure],
    sums_factory: Callable[[str], PairSums],
) -> list[str]:
    return [
        f"double({measure(sums_factory(column))}) AS {column}_{name}"
        for column in value_columns(vectors)
        for name, measure in measures.items()
    ]
