"""Queries over the gold standard: pairs, label consistency and corpus coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.operators import counts, gold, paths
from lexikin.operators.gold import PAIR_KEY
from lexikin.operators.graph import connected_components
from lexikin.operators.vectors import compute_vector_sizes, join_pair_sides
from lexikin.queries import inputs
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import read_table


def gold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gold lines into typed, stemmed pairs, and log how many lines are skipped."""
    lines = read_table(spark, data_dir, "gold_lines")
    gold.report_malformed_lines(lines)
    return gold.parse_gold(lines)


def gold_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gold lexemes with their corpus frequency and number of features."""
    corpus_counts = inputs.load_corpus_counts(spark, data_dir)
    return (
        gold.explode_pair_sides(inputs.load_gold_standard(spark, data_dir))
        .groupBy("lexeme")
        .agg(
            F.expr("count(DISTINCT if(side = 1, w1, w2)) AS n_words"),
            F.count_distinct(*PAIR_KEY).alias("n_pairs"),
        )
        .join(corpus_counts.lexemes, "lexeme", "left")
        .join(compute_vector_sizes(corpus_counts.pairs), "lexeme", "left")
        .fillna(0, ["count_l", "n_features"])
    )


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sides of each gold pair have a vector. The pipeline drops pairs with neither."""
    labelled_pairs = gold.get_first_labels(
        inputs.load_gold_standard(spark, data_dir)
    ).select(*PAIR_KEY, "related")
    vector_sizes = compute_vector_sizes(
        counts.count_pairs(inputs.load_observations(spark, data_dir))
    )
    has_vector1 = F.col("n_features1") > 0
    has_vector2 = F.col("n_features2") > 0
    coverage = (
        F.when(has_vector1 & has_vector2, "both")
        .when(has_vector1, "first")
        .when(has_vector2, "second")
    )
    return (
        join_pair_sides(labelled_pairs, vector_sizes)
        .fillna(0)
        .withColumn("coverage", coverage.otherwise("none"))
    )


def gold_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stem pairs, including reversed ones, and flag conflicting labels."""
    pair_stats = materialize(
        inputs.load_gold_standard(spark, data_dir)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("related").alias("n_related"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("related", "line_no").alias("related"),
        )
    )
    reversed_pairs = pair_stats.filter("l1 != l2").selectExpr(
        "l2 AS l1", "l1 AS l2", "related AS reverse_related"
    )
    conflict_expr = (
        "n_related NOT IN (0, n_lines) OR (reverse_related != related) IS TRUE"
    )
    return (
        pair_stats.join(reversed_pairs, PAIR_KEY, "left")
        .filter("n_lines > 1 OR reverse_related IS NOT NULL")
        .withColumn("conflict", F.expr(conflict_expr))
    )


def pair_dependency_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dependency paths that connect the two words of each gold pair in the corpus."""
    labelled_pairs = inputs.labels(spark, data_dir).selectExpr(
        "l1", "l2", "label AS related"
    )
    return paths.count_paths(labelled_pairs, inputs.load_corpus_lines(spark, data_dir))


def related_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of related pairs and count the unrelated pairs within each."""
    labels = inputs.labels(spark, data_dir)
    related_pairs = labels.filter("label").select(*PAIR_KEY)
    components = materialize(
        connected_components(gold.vocabulary(related_pairs), related_pairs)
    )
    unrelated_counts = materialize(
        join_pair_sides(
            labels.filter("NOT label"),
            components.select("lexeme", "component"),
            "inner",
        )
        .filter("component1 = component2")
        .groupBy(F.col("component1").alias("component"))
        .count()
    )
    return components.join(unrelated_counts, "component", "left").selectExpr(
        "lexeme",
        "component AS group_name",
        "component_size AS group_size",
        "coalesce(count, 0) AS n_unrelated_inside",
    )
