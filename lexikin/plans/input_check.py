"""Per-file validation of the inputs that lists of files, folders and globs resolve to."""

import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.operators import arcs
from lexikin.sources import corpus
from lexikin.sources.files import HadoopFiles
from lexikin.sources.tables import create_empty_table

_FILE_LISTING_SCHEMA = pa.schema(
    dict.fromkeys(["input_list", "path", "format", "file"], pa.string())
)
_LINE_COUNTS_SCHEMA = (
    "file string, n_lines bigint, n_valid bigint, first_fatal_line bigint"
)


def check_input_lists(
    spark: SparkSession, input_lists: Sequence[str], root: str = "."
) -> DataFrame:
    """Return one row per ``input_list`` and matching file, reading each file only once.

    Each row has the file's ``path``, ``format``, ``n_lines``, ``n_valid`` and ``first_fatal_line``
    number. Paths under ``root`` are reported relative to it. A list with an entry that matches no
    file, which the pipeline would reject, yields a single row containing that entry.
    """
    root = HadoopFiles(spark).qualified(root)
    listing_rows, files = [], {}
    for input_list in input_lists:
        entries_by_path = {
            _beneath(root, entry): entry for entry in corpus.split_path_list(input_list)
        }
        try:
            matched_files = corpus.find_files(spark, list(entries_by_path))
        except corpus.PathsNotFoundError as error:
            listing_rows.append((input_list, entries_by_path[error.paths[0]]))
            continue
        files |= matched_files
        for file in matched_files:
            listing_rows.append(
                (
                    input_list,
                    file.removeprefix(f"{root}/"),
                    matched_files[file].format,
                    file,
                )
            )
    line_counts = (
        _count_lines(spark, files)
        if files
        else create_empty_table(spark, _LINE_COUNTS_SCHEMA)
    )
    listing_table = pa.Table.from_pylist(
        [dict(zip(_FILE_LISTING_SCHEMA.names, row)) for row in listing_rows],
        _FILE_LISTING_SCHEMA,
    )
    zero_if_found = F.when(F.isnotnull("file"), 0)
    return (
        spark.createDataFrame(listing_table)
        .join(line_counts, "file", "left")
        .withColumns(
            {name: F.coalesce(name, zero_if_found) for name in ("n_lines", "n_valid")}
        )
        .drop("file")
    )


def _beneath(root: str, path: str) -> str:
    return path if ":/" in path else posixpath.join(root, path)


def _count_lines(spark: SparkSession, files: corpus.CorpusFiles) -> DataFrame:
    fatal_row_id = F.when(F.col("reason").isin(*arcs.FATAL_REASONS), F.col("row_id"))
    return (
        arcs.validate_lines(corpus.read_files(spark, files))
        .groupBy("file", "split")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.isnull("reason")).alias("n_valid"),
            F.min("row_id").alias("first_row_id"),
            F.min(fatal_row_id).alias("fatal_row_id"),
        )
        .withColumn("fatal_line", F.col("fatal_row_id") + corpus.line_number_offset())
        .groupBy("file")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_valid").alias("n_valid"),
            F.min("fatal_line").alias("first_fatal_line"),
        )
    )
