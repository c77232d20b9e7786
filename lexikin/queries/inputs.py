"""Helpers for loading common query inputs from the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lexikin.ml import dataset
from lexikin.ml.dataset import TrainingData
from lexikin.operators import counts, gold, neighbours
from lexikin.operators.associations import measure_associations
from lexikin.operators.counts import Counts
from lexikin.plans.stages import Stages
from lexikin.sources.scratch import materialize, new_scratch_path
from lexikin.sources.tables import read_table


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new path in scratch space."""
    return output or new_scratch_path(spark, "output")


def stages(spark: SparkSession, output: str | None) -> Stages:
    """Create pipeline stages that write to the folder returned by ``resolve_output_folder``."""
    return Stages(spark, resolve_output_folder(spark, output))


def load_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw corpus lines."""
    return read_table(spark, data_dir, "arc_lines")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stemmed tokens from the corpus."""
    return counts.extract_observations(load_corpus_lines(spark, data_dir))


def load_corpus_counts(spark: SparkSession, data_dir: str) -> Counts:
    """Compute and materialize the corpus count tables."""
    return counts.count_corpus(load_corpus_lines(spark, data_dir))


def associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four association measures for each lexeme-feature pair in the corpus."""
    return measure_associations(load_corpus_counts(spark, data_dir))


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the positive-PMI profiles for the corpus."""
    return neighbours.build_profiles(associations(spark, data_dir))


def gold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw gold standard lines."""
    return read_table(spark, data_dir, "gold_lines")


def load_gold_standard(
    spark: SparkSession, data_dir: str, fold_case: bool = False
) -> DataFrame:
    """Load and parse the valid gold lines."""
    return gold.parse_gold(gold_lines(spark, data_dir), fold_case)


def load_stem_pairs(
    spark: SparkSession, data_dir: str, fold_case: bool = False
) -> DataFrame:
    """Materialize the distinct stem pairs in the gold standard."""
    return materialize(
        gold.get_distinct_pairs(load_gold_standard(spark, data_dir, fold_case))
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the gold stem pairs with their words and labels."""
    return dataset.build_gold_labels(gold_lines(spark, data_dir))


def load_vector_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Build labelled, imputed training data from the vector lines."""
    lines = read_table(spark, data_dir, "vector_lines")
    return dataset.training_data_from_vector_lines(lines, labels(spark, data_dir))


def load_corpus_training_data(spark: SparkSession, data_dir: str) -> TrainingData:
    """Build labelled, imputed training data from the corpus similarities of the gold pairs."""
    return dataset.training_data_from_counts(
        load_corpus_counts(spark, data_dir), labels(spark, data_dir)
    )
