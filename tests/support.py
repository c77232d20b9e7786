"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lexikin.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# stdout is process-wide, so only one thread at a time may redirect it.
_stdout_lock = Lock()


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def corpus(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a single-file corpus DataFrame with lines numbered from 1."""
    return table(
        spark, SCHEMAS["arc_lines"], [(n, 1, line) for n, line in enumerate(lines, 1)]
    )


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SCHEMAS[name], rows), path)


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table, leaving those not in ``tables`` empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


@contextmanager
def temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def physical_plan(result: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with _stdout_lock, redirect_stdout(StringIO()) as output:
        result.explain(mode)
    return output.getvalue()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def values_equal(left, right, tolerance: float) -> bool:
    """Compare values recursively, with a tolerance for floats and NaN equal to NaN."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            values_equal(a, b, tolerance) for a, b in pairs
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | list, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that two results contain the same rows, ignoring order."""

    def sort_rows(rows: Iterable) -> list[tuple]:
        def sort_key(row: tuple) -> list:
            return [repr(value) for value in row if not isinstance(value, float)] + [
                repr(row)
            ]

        return sorted(map(tuple, rows), key=sort_key)

    actual_rows = sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert values_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's columns and rows match those of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_rows_equal(result, rows)


def roc_auc(rows: Iterable) -> float:
    """Compute ROC AUC from ``label`` and ``p_true`` by comparing every positive-negative pair."""
    rows = list(rows)
    positive_scores = [row.p_true for row in rows if row.label]
    negative_scores = [row.p_true for row in rows if not row.label]
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


def sum_shuffle_metric(result: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute a DataFrame and sum a metric over its shuffles, excluding materialized inputs."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_metric = node.metrics().get(metric)
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )
        return children_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    result.collect()
    return sum_subtree(result._jdf.queryExecution().executedPlan().executedPlan())
