"""Build training data by joining similarities to gold labels and imputing non-finite values."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.operators.counts import Counts
from lexikin.operators.gold import PAIR_KEY, get_first_labels, parse_gold
from lexikin.operators.similarity import SIMILARITY_COLUMNS, compare_pairs
from lexikin.sources import vector_files
from lexikin.sources.files import HadoopFiles
from lexikin.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows, their key columns, and the column means used for imputation."""

    rows: DataFrame
    key: list[str]
    means: dict[str, float]


def build_gold_labels(gold_lines: DataFrame) -> DataFrame:
    """Materialize ``l1, l2, word1, word2, label`` from the first gold line of each stem pair."""
    labels = get_first_labels(parse_gold(gold_lines))
    return materialize(labels.toDF(*PAIR_KEY, "word1", "word2", "label"))


def finite_mean_sql(column: str) -> str:
    """Return SQL for the mean of a column's finite values, or NaN if it has none."""
    return f"coalesce(avg({ieee.finite_or(column)}), {ieee.NAN})"


def compute_finite_means(similarities: DataFrame) -> dict[str, float]:
    """Compute the mean of the finite values in each of the 24 similarity columns."""
    mean_exprs = [f"{finite_mean_sql(name)} AS {name}" for name in SIMILARITY_COLUMNS]
    return similarities.selectExpr(*mean_exprs).first().asDict()


def impute(similarities: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Replace NaN and infinite values with the given column means."""
    return similarities.withColumns(
        {
            name: F.expr(ieee.finite_or(name, ieee.literal(mean)))
            for name, mean in means.items()
        }
    )


def join_labels(
    similarities: DataFrame, labels: DataFrame, key: list[str]
) -> DataFrame:
    """Inner join to the gold labels and select the key, words, label and 24 similarities."""
    labelled = similarities.join(labels, PAIR_KEY)
    return labelled.selectExpr(*key, "word1", "word2", "label", *SIMILARITY_COLUMNS)


def build_training_data(
    similarities: DataFrame, labels: DataFrame, key: list[str]
) -> TrainingData:
    """Label and impute a materialized DataFrame. The means include unlabelled rows."""
    means = compute_finite_means(similarities)
    return TrainingData(
        impute(join_labels(similarities, labels, key), means), key, means
    )


def training_data_from_vector_lines(
    lines: DataFrame, labels: DataFrame
) -> TrainingData:
    """Build training data with one row per well-formed vector line that has a label."""
    return build_training_data(
        materialize(vector_files.parse_vector_lines(lines)), labels, ["vector_id"]
    )


def training_data_from_counts(counts: Counts, labels: DataFrame) -> TrainingData:
    """Build training data directly from corpus counts, using the same pairs as the vector files."""
    pairs = labels.filter(vector_files.is_writable_pair()).select(*PAIR_KEY)
    return build_training_data(compare_pairs(pairs, counts), labels, PAIR_KEY)


def get_rejected_vector_lines(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Return lines excluded from training as ``malformed`` or ``unlabelled`` (with the pair)."""
    malformed = vector_files.get_malformed_vector_lines(lines)
    unlabelled = vector_files.get_well_formed_lines(lines).join(
        labels, PAIR_KEY, "left_anti"
    )
    return malformed.selectExpr(
        "vector_id", "file_name", "'malformed' AS reason"
    ).unionByName(
        unlabelled.selectExpr(
            "vector_id", "file_name", "'unlabelled' AS reason", *PAIR_KEY
        ),
        allowMissingColumns=True,
    )


def write_means(spark: SparkSession, means: Mapping[str, float], path: str) -> None:
    """Write the column means as JSON, so new rows can be imputed the same way as training rows."""
    HadoopFiles(spark).write_text(path, json.dumps(means, indent=2))


def read_means(spark: SparkSession, path: str) -> dict[str, float]:
    """Read the column means saved by ``write_means``."""
    return json.loads(HadoopFiles(spark).read_text(path))
