"""Pair-vector text files, which pass similarity scores from the pipeline to the classifier.

Each line contains ``<l1,l2>``, a tab, and the 24 similarities as ``[v1, v2, ..., v24]``. A *vector
lines* DataFrame has the columns ``vector_id``, ``file_name`` and ``line``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions.columns import evaluate_once
from lexikin.operators.gold import PAIR_KEY
from lexikin.operators.similarity import SIMILARITY_COLUMNS
from lexikin.sources.text import read_numbered_lines

MARKER_FILE = "_SUCCESS"

_STEM_PATTERN = r"[^,\t]+"
_VALUE_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?+(?:[Ee][+-]?[0-9]++)?+|NaN|-?Infinity)"
_LINE_PATTERN = rf"^<{_STEM_PATTERN},{_STEM_PATTERN}>\t\[{_VALUE_PATTERN}(?:, {_VALUE_PATTERN}){{{len(SIMILARITY_COLUMNS) - 1}}}\]\z"


def read_vector_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the vector lines in a folder, numbered in file order."""
    return read_numbered_lines(spark, folder).withColumnRenamed("line_no", "vector_id")


def get_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Return well-formed lines with ``l1`` and ``l2`` extracted, without parsing the values."""
    pair_expr = r"substring(line, 2, instr(line, '\t') - 3)"
    key_exprs = [
        f"substring_index({pair_expr}, ',', {index}) AS {name}"
        for name, index in zip(PAIR_KEY, (1, -1))
    ]
    return (
        _validate_vector_lines(lines)
        .filter("well_formed")
        .selectExpr("vector_id", "file_name", "line", *key_exprs)
    )


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Parse each well-formed line into ``vector_id, file_name, l1, l2`` and the 24 similarities."""
    values = F.expr(r"split(btrim(substring_index(line, '\t', -1), '[]'), ',')")
    return (
        get_well_formed_lines(lines)
        .withColumn("numbers", evaluate_once(values.cast("array<double>")))
        .selectExpr(
            "vector_id",
            "file_name",
            *PAIR_KEY,
            *[
                f"numbers[{index}] AS {name}"
                for index, name in enumerate(SIMILARITY_COLUMNS)
            ],
        )
    )


def get_malformed_vector_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines, ignoring empty lines and the marker file."""
    return _validate_vector_lines(lines).filter("NOT well_formed").drop("well_formed")


def load_vectors(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write malformed lines to a new quarantine table and return the parsed valid lines."""
    get_malformed_vector_lines(lines).write.parquet(quarantine_path)
    return parse_vector_lines(lines).drop("file_name")


def is_writable_pair() -> Column:
    """Check that ``l1, l2`` is serializable: neither stem is empty or contains a comma or tab."""
    return F.concat_ws(",", *PAIR_KEY).rlike(rf"^{_STEM_PATTERN},{_STEM_PATTERN}\z")


def format_vector_lines(similarities: DataFrame) -> DataFrame:
    """Return ``l1``, ``l2`` and ``line`` for each writable pair, serialized at full precision."""
    values = ", ".join(f"string({name})" for name in SIMILARITY_COLUMNS)
    line_expr = (
        rf"concat('<', l1, ',', l2, '>\t[', concat_ws(', ', {values}), ']') AS line"
    )
    return similarities.filter(is_writable_pair()).selectExpr(*PAIR_KEY, line_expr)


def write_vector_folder(similarities: DataFrame, folder: str) -> None:
    """Write the writable pairs in sorted order, so that line numbers are deterministic."""
    format_vector_lines(similarities.orderBy(*PAIR_KEY)).select("line").write.text(
        folder
    )


def _validate_vector_lines(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter(
        (F.col("line") != "") & (F.col("file_name") != MARKER_FILE)
    )
    return data_lines.withColumn(
        "well_formed", evaluate_once(F.col("line").rlike(_LINE_PATTERN))
    )
