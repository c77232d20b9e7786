"""Parquet readers and writers for input tables and job outputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexikin.sources.files import HadoopFiles, escape_glob

# Input table schemas. The first column of each is the record ID, which duplicate rows share.
SCHEMAS = {
    "arc_lines": "line_id bigint, file_id bigint, line string",
    "corpus_files": "file_id bigint, path string",
    "run_configs": "run_name string, input_paths string",
    "gold_lines": "line_no bigint, line string",
    "vector_lines": "vector_id bigint, file_name string, line string",
    "documents": "doc_id bigint, text string, lang string",
    "arc_feed": (
        "feed_id bigint, batch_no int, parsed_at timestamp_ntz, sent_at timestamp_ntz, line string"
    ),
    "pair_requests": "request_id bigint, requested_at timestamp_ntz, word1 string, word2 string",
    "prediction_log": (
        "prediction_id bigint, model_name string, fold int, word1 string, word2 string,"
        " related boolean, p_true double, scored_at timestamp_ntz"
    ),
}

# Compression codec for large tables, on the scale of a corpus or its count matrix.
COMPACT_CODEC = "zstd"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def write_and_reload(
    df: DataFrame,
    path: str,
    group_rows: int | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back.

    ``group_rows`` limits the rows per row group, the unit that a reader loads or skips.
    ``compression`` overrides the session's compression codec.
    """
    options = {"parquet.block.row.count.limit": group_rows, "compression": compression}
    df.write.options(
        **{name: value for name, value in options.items() if value}
    ).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    values: Iterable[str],
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Write a partitioned table and return one DataFrame per value, keyed by partition path."""
    spark = df.sparkSession
    options = {"compression": compression} if compression else {}
    df.write.options(**options).partitionBy(partition_col).parquet(path)
    schema = df.drop(partition_col).schema
    written = HadoopFiles(spark).names(path)
    partitions = [f"{partition_col}={value}" for value in values]
    for missing in set(partitions).difference(written):
        create_empty_table(spark, schema).write.parquet(f"{path}/{missing}")
    return {
        f"{path}/{name}": read_parquet(spark, f"{path}/{name}", schema)
        for name in partitions
    }


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def create_name_table(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name, so reports can include names that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )
