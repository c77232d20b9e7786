"""Queries for the corpus count tables and their totals."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions.columns import checked_sum
from lexikin.operators.counts import count_words
from lexikin.plans.stages import Stages
from lexikin.queries import inputs


def lexeme_feature_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the co-occurrence count for each head lexeme and syntactic feature."""
    return inputs.stages(spark, output).count_pairs(
        inputs.load_observations(spark, data_dir)
    )


def feature_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature counts, with their total in a sidecar file."""
    stages = inputs.stages(spark, output)
    stages.count_pairs(inputs.load_observations(spark, data_dir))
    return _with_total(stages.count_features(), stages, "count_all_f")


def lexeme_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lexeme counts, with their total in a sidecar file."""
    stages = inputs.stages(spark, output)
    lexemes = stages.count_lexemes(
        count_words(inputs.load_corpus_lines(spark, data_dir))
    )
    return _with_total(lexemes, stages, "count_all_l")


def join_lexeme_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the lexeme-feature counts with the lexeme counts and write the result."""
    stages = inputs.stages(spark, output)
    stages.count_all(inputs.load_observations(spark, data_dir))
    return stages.join_lexeme_counts()


def corpus_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both corpus totals to sidecar files and return them with the count matrix size."""
    counts = inputs.load_corpus_counts(spark, data_dir)
    tables = {
        "n_lexemes": counts.lexemes,
        "n_features": counts.features,
        "n_pairs": counts.pairs,
    }
    report = spark.range(1, numPartitions=1).drop("id")
    stages = inputs.stages(spark, output)
    for name, total in asdict(counts.totals).items():
        stages.write_total(name, total)
        report = _with_total(report, stages, name)
    row_counts = {
        name: table.groupBy().count().scalar() for name, table in tables.items()
    }
    return report.withColumns(row_counts)


def feature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up arc weights and distinct head counts by feature, by dependency label and overall."""
    grains_expr = """
        stack(3, 'feature', label, feature, 'label', label, '', 'total', '', '')
        AS (grain, label, feature)
    """
    zero_total_row = spark.range(1, numPartitions=1).selectExpr(
        "'total'", "''", "''", "null", "0L"
    )
    return (
        inputs.load_observations(spark, data_dir)
        .filter("kept")
        .selectExpr(grains_expr, "head", "weight")
        .union(zero_total_row)
        .groupBy("grain", "label", "feature")
        .agg(
            checked_sum("weight").alias("count_f"),
            F.count_distinct("head").alias("n_lexemes"),
        )
    )


def _with_total(df: DataFrame, stages: Stages, name: str) -> DataFrame:
    return df.withColumn(name, F.lit(stages.read_total(name)).cast("bigint"))
