"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a sampling hash (the ``lot`` column) of its id and size. If a source's target is
2.3 times its size, all its documents are included twice, and those with a hash below a threshold
are included a third time. The threshold comes from a histogram of word counts bucketed by the
leading hash bits. Only the bucket in which the target is reached is refined, using the next bits,
until it contains a single hash value.

The hashes do not depend on the budget, so the mix for a smaller budget is a subset of any larger
one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexikin.llm.texts import word_count
from lexikin.operators.ordering import add_row_numbers
from lexikin.sources.scratch import materialize

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """Materialized document sizes, with a sampling threshold for each source and budget."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    def report(self) -> DataFrame:
        """Return the ``size``, ``copies`` and words ``taken`` for each document and ``budget``.

        ``source``, ``source_size`` and ``target`` describe the document's source.
        """
        joined = self.sizes.join(self.thresholds, F.expr("source <=> of_source"))
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * _copy_count()).alias("taken"),
            _copy_count().alias("copies"),
            "source",
            "budget",
        )

    def take(self, documents: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the sampled documents with all their columns, one row per planned copy."""
        if budget not in self.budgets:
            raise ValueError(f"The mix was planned for the budgets {self.budgets}")
        thresholds = self.thresholds.filter(F.col("budget") == budget)
        return (
            _add_sampling_hash(documents, self.seed, F.struct("*").alias("document"))
            .join(thresholds, F.expr("source <=> of_source"))
            .select("document", F.explode(F.array_repeat(F.lit(0), _copy_count())))
            .select("document.*")
        )


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a multiple of the total word count, across ``source`` values by weight.

    ``weights`` is either a mapping by source, where missing sources default to 0, or a sequence
    cycled over the sources in code point order. Null counts as a source and sorts last. Each target
    is capped at ``max_epochs`` times the source's size; the excess is redistributed by weight, or
    dropped if every source is capped. A source's sampled word count is within half a document of
    its target.

    Rows with the same source, id and size, including null ids, are included or excluded together.
    Documents without words are sampled like any other but add no words. Empty input yields an
    empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, max_epochs) < 0
    ):
        raise ValueError("A mix needs weights and budgets, and none may be negative")
    sizes = materialize(_add_sampling_hash(documents, seed))
    sources = _assign_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    targets = reduce(
        DataFrame.union,
        [_compute_word_targets(sources, b, max_epochs) for b in set(budgets)],
    )
    return MixPlan(
        sizes, _compute_sampling_thresholds(sizes, materialize(targets)), budgets, seed
    )


def _add_sampling_hash(
    documents: DataFrame, seed: int, *extra_cols: Column
) -> DataFrame:
    sizes = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        word_count().alias("size"),
        *extra_cols,
    )
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - SAMPLING_HASH_BITS
    )
    return sizes.withColumn("lot", sampling_hash)


def _copy_count() -> Column:
    return F.expr("int(epochs + int(lot < threshold))")


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return materialize(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    weight_cycle = F.lit([float(weight) for weight in weights])
    numbered = add_row_numbers(sources, [F.col("source").asc_nulls_last()], "number")
    return numbered.withColumn(
        "weight", weight_cycle[((F.col("number") - 1) % len(weights)).cast("int")]
    )


def _compute_word_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source caps."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_words = F.sum(size) * float(budget) - F.sum(
            size * is_capped.cast("int")
        ) * float(max_epochs)
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.select(
        F.col("source").alias("of_source"),
        F.lit(float(budget)).alias("budget"),
        size,
        F.least(weight * words_per_weight, max_words).alias("target"),
    ).withColumn("epochs", F.expr("floor(target / greatest(source_size, 1))"))


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each target the hash threshold that selects the documents of its partial epoch."""
    unresolved = targets.selectExpr(
        "*", "0L AS boundary", "target - epochs * source_size AS wanted"
    )
    nearest_cutoff = "first_lot + int(2 * wanted > words)"
    threshold_expr = (
        f"if(target > epochs * source_size, {nearest_cutoff}, 0) AS threshold"
    )
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        refined = materialize(_refine_boundary_buckets(sizes, unresolved, shift))
        resolved.append(
            refined.filter("is_one_lot").selectExpr(*targets.columns, threshold_expr)
        )
        unresolved = refined.filter("NOT is_one_lot").select(*unresolved.columns)
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, resolved)


def _refine_boundary_buckets(
    sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each ``boundary`` bucket, keeping the one whose running total crosses ``wanted``."""
    join_condition = (
        f"source <=> of_source AND shiftright(lot, {shift + BUCKET_BITS}) = boundary"
    )
    histogram = (
        sizes.join(unresolved, F.expr(join_condition))
        .groupBy(*unresolved.columns, F.shiftright("lot", shift).alias("bucket"))
        .agg(
            F.expr("sum(size) AS words"),
            F.expr("min(lot) AS first_lot"),
            F.expr("min(lot) = max(lot) AS is_one_lot"),
        )
    )
    bucket_window = Window.partitionBy("of_source", "budget").orderBy("bucket")
    return (
        histogram.withColumn(
            "before", F.sum("words").over(bucket_window) - F.col("words")
        )
        .withColumn("is_last", F.lead("bucket").over(bucket_window).isNull())
        .filter(
            "before <= greatest(wanted, 0) AND (wanted < before + words OR is_last)"
        )
        .withColumns({"boundary": F.col("bucket"), "wanted": F.expr("wanted - before")})
    )
