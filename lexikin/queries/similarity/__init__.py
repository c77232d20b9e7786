"""Vector similarity queries for the gold pairs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lexikin.functions.measures import DIVERGENCES, EXTRA_SIMILARITIES, Measure
from lexikin.operators import counts, similarity, vectors
from lexikin.operators.associations import (
    ASSOCIATIONS,
    EXTRA_ASSOCIATIONS,
    drop_rare_features,
)
from lexikin.operators.counts import Counts
from lexikin.operators.gold import PAIR_KEY
from lexikin.plans.stages import SIMILARITIES
from lexikin.queries import inputs
from lexikin.session import run_in_parallel
from lexikin.sources.tables import write_and_reload
from lexikin.sources.vector_files import format_vector_lines


def gold_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the association vectors of the gold lexemes and return them unpacked."""
    stages = inputs.stages(spark, output)
    _, association_scores = run_in_parallel(
        spark,
        lambda: stages.store_gold_pairs(inputs.gold_lines(spark, data_dir)),
        lambda: inputs.associations(spark, data_dir),
    )
    return vectors.unpack_vectors(stages.build_vectors(association_scores))


def pair_similarity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fold_case: bool = False,
) -> DataFrame:
    """Write the 24 similarities for each gold pair: six measures over four associations."""
    similarities = similarity.compare_pairs(
        *_load_pairs_and_counts(spark, data_dir, fold_case)
    )
    return write_and_reload(
        similarities, f"{inputs.resolve_output_folder(spark, output)}/{SIMILARITIES}"
    )


def lowercase_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24 similarities with every word lower-cased before it is stemmed."""
    return pair_similarity(spark, data_dir, fold_case=True)


def pruned_pair_similarity(
    spark: SparkSession, data_dir: str, min_count: int = 50
) -> DataFrame:
    """Compute the 24 similarities without the rare features, whose PMI is unreliable."""
    pairs, corpus_counts = _load_pairs_and_counts(spark, data_dir)
    return similarity.compare_pairs(pairs, drop_rare_features(corpus_counts, min_count))


def pair_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each gold pair's similarities as a vector file line."""
    return format_vector_lines(pair_similarity(spark, data_dir))


def pair_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two vectors of each gold pair by feature."""
    return vectors.align_features(
        *_load_pairs_and_vectors(spark, data_dir, ASSOCIATIONS)
    )


def kl_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's Kullback-Leibler divergence from the pair's midpoint, per association."""
    pairs, pair_vectors = _load_pairs_and_vectors(spark, data_dir, ASSOCIATIONS)
    stack_args = ", ".join(f"'{name}', {name}_kl1, {name}_kl2" for name in ASSOCIATIONS)
    return similarity.compare_vectors(pairs, pair_vectors, DIVERGENCES).selectExpr(
        *PAIR_KEY,
        f"stack({len(ASSOCIATIONS)}, {stack_args}) AS (association, kl1, kl2)",
    )


def custom_similarity(
    spark: SparkSession,
    data_dir: str,
    associations: Sequence[str] = ("prob", "ppmi"),
    measures: Mapping[str, Measure] = EXTRA_SIMILARITIES,
) -> DataFrame:
    """Score the gold pairs with the given associations and measures, including directional ones."""
    formulas = ASSOCIATIONS | EXTRA_ASSOCIATIONS
    selected_formulas = {name: formulas[name] for name in associations}
    similarities = similarity.compare_vectors(
        *_load_pairs_and_vectors(spark, data_dir, selected_formulas), measures
    )
    stack_rows = [
        f"'{name}', '{measure}', {name}_{measure}"
        for name in selected_formulas
        for measure in measures
    ]
    return similarities.selectExpr(
        *PAIR_KEY,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (association, measure_name, score)",
    )


def _load_pairs_and_counts(
    spark: SparkSession, data_dir: str, fold_case: bool = False
) -> tuple[DataFrame, Counts]:
    return run_in_parallel(
        spark,
        lambda: inputs.load_stem_pairs(spark, data_dir, fold_case),
        lambda: counts.count_corpus(
            inputs.load_corpus_lines(spark, data_dir), fold_case
        ),
    )


def _load_pairs_and_vectors(
    spark: SparkSession, data_dir: str, associations: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    pairs, corpus_counts = _load_pairs_and_counts(spark, data_dir)
    return pairs, similarity.build_pair_vectors(pairs, corpus_counts, associations)
