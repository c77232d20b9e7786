"""Queries that prepare and profile the classifier's training data."""

from pyspark.sql import DataFrame, SparkSession

from lexikin.ml import dataset, folds
from lexikin.queries import inputs
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import read_table, write_and_reload
from lexikin.sources.vector_files import parse_vector_lines


def corpus_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the labelled, imputed table from corpus lines and write it with its column means."""
    training_data = inputs.load_corpus_training_data(spark, data_dir)
    folder = inputs.resolve_output_folder(spark, output)
    training_df = write_and_reload(training_data.rows, f"{folder}/training_table")
    dataset.write_means(spark, training_data.means, f"{folder}/means.json")
    return training_df


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the gold words and label to each pair vector, leaving its values unchanged."""
    labels = inputs.labels(spark, data_dir)
    return dataset.join_labels(_read_vectors(spark, data_dir), labels, ["vector_id"])


def impute_nonfinite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN and infinite values with the column mean in all pair vectors, labelled or not."""
    vectors = materialize(_read_vectors(spark, data_dir))
    return dataset.impute(vectors, dataset.compute_finite_means(vectors))


def vector_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector lines that are malformed or have no gold label."""
    lines = read_table(spark, data_dir, "vector_lines")
    return dataset.get_rejected_vector_lines(lines, inputs.labels(spark, data_dir))


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = folds.SEED
) -> DataFrame:
    """Assign the labelled rows to ten folds, stratified by label."""
    labelled_df = label_pairs(spark, data_dir).select("vector_id", "label")
    return folds.assign_stratified_folds(
        materialize(labelled_df), ["vector_id"], seed=seed
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vector_lines(read_table(spark, data_dir, "vector_lines")).drop(
        "file_name"
    )
