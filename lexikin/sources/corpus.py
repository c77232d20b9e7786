"""Corpus I/O for plain text files and Hadoop SequenceFiles with 64-bit keys and text values."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexikin.sources.files import HadoopFiles, escape_glob
from lexikin.sources.tables import create_empty_table

# The magic bytes and format version at the start of every SequenceFile.
SEQUENCE_FILE_MAGIC = b"SEQ\x06"

FILES_PER_TASK = 256
MAX_SAMPLED_FILES = 256


class CorpusFile(NamedTuple):
    """A file's ``format`` ("sequence" or "text") and size in bytes."""

    format: str
    n_bytes: int


CorpusFiles = Mapping[str, CorpusFile]


class PathsNotFoundError(FileNotFoundError):
    """Raised when input paths match no files. ``paths`` lists the unmatched paths."""

    def __init__(self, paths: Sequence[str]):
        super().__init__(f"Unknown input paths: {', '.join(paths)}")
        self.paths = paths


def split_path_list(path_list: str) -> list[str]:
    """Split comma-separated paths, preserving order and dropping duplicates and empty entries."""
    return [path for path in dict.fromkeys(path_list.split(",")) if path]


def require_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    """Check that all paths exist, raising ``PathsNotFoundError`` with any that are missing."""
    files = HadoopFiles(spark)
    missing_paths = [path for path in paths if not files.exists(path)]
    if missing_paths:
        raise PathsNotFoundError(missing_paths)


def find_files(
    spark: SparkSession, paths: Sequence[str], patterns: bool = True
) -> CorpusFiles:
    """Return metadata for each distinct file in ``HadoopFiles.listings``, keyed by qualified path.

    Raises ``PathsNotFoundError`` if a path or glob pattern matches no files.
    """
    if not paths:
        raise ValueError("The list of corpus paths is empty")
    listings = HadoopFiles(spark).listings(paths, patterns)
    if missing_paths := [path for path, files in zip(paths, listings) if not files]:
        raise PathsNotFoundError(missing_paths)
    file_metadata = _read_headers_and_sizes(spark, sorted(set().union(*listings)))
    return {
        file: CorpusFile(
            "sequence" if header == SEQUENCE_FILE_MAGIC else "text", n_bytes
        )
        for file, (header, n_bytes) in sorted(file_metadata.items())
    }


def read_corpus(
    spark: SparkSession, paths: Sequence[str], patterns: bool = True
) -> DataFrame:
    """Read files, folders (recursively) and globs into one DataFrame; see ``read_files``."""
    return read_files(spark, find_files(spark, paths, patterns))


def read_files(spark: SparkSession, files: CorpusFiles) -> DataFrame:
    """Read each file in its own format, as rows of ``file``, ``split``, ``row_id`` and ``line``.

    ``split`` and ``row_id`` order the lines within a file; ``with_line_numbers`` converts them to
    line numbers. ``line_id`` is the record key for SequenceFiles and null for text files.
    """
    dfs = [
        reader(spark, paths)
        for file_format, reader in (
            ("sequence", _read_sequence_files),
            ("text", _read_text_files),
        )
        if (
            paths := [
                escape_glob(file) for file in files if files[file].format == file_format
            ]
        )
    ]
    return reduce(DataFrame.union, dfs)


def sample_lines(spark: SparkSession, files: CorpusFiles, n_bytes: int) -> DataFrame:
    """Sample about ``n_bytes`` of lines from up to ``MAX_SAMPLED_FILES`` evenly spaced files."""
    sampled_files = {
        name: files[name]
        for name in list(files)[:: ceil(len(files) / MAX_SAMPLED_FILES)]
    }
    fraction = n_bytes / max(
        sum(file.n_bytes for file in sampled_files.values()), n_bytes
    )
    return read_files(spark, sampled_files).select("line").sample(fraction, seed=0)


def with_line_numbers(subset_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the position in the source file, to a subset of ``read_files`` rows."""
    splits = lines.groupBy("file", "split").agg(
        F.count("*").alias("n_lines"), F.min("row_id").alias("first_row_id")
    )
    offsets = splits.select("file", "split", line_number_offset().alias("shift"))
    return subset_df.join(offsets, ["file", "split"]).select(
        "file",
        F.expr("row_id + shift AS line_no"),
        *subset_df.drop("file", "split", "row_id").columns,
    )


def line_number_offset() -> Column:
    """Return the per-split offset that converts ``row_id`` to a 1-based line number in its file.

    Expects one row per ``file`` and ``split``, with ``n_lines`` and ``first_row_id`` columns.
    """
    running_total = F.sum("n_lines").over(Window.partitionBy("file").orderBy("split"))
    return running_total - F.col("n_lines") - F.col("first_row_id") + 1


def compute_path_stats(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Return ``name``, ``n_lines`` and ``n_bytes`` for each named literal path, in one pass."""
    if not paths:
        return create_empty_table(spark, "name string, n_lines bigint, n_bytes bigint")
    file_stats = (
        read_corpus(spark, list(paths.values()), patterns=False)
        .groupBy("file")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length("line")).alias("n_bytes"),
        )
    )
    listings = zip(paths, HadoopFiles(spark).listings(list(paths.values())))
    file_records = [
        {"name": name, "file": file} for name, files in listings for file in files
    ]
    return (
        spark.createDataFrame(pa.Table.from_pylist(file_records))
        .join(file_stats, "file", "left")
        .groupBy("name")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_lines", "n_bytes")
            ]
        )
    )


def write_sequence_files(lines: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``line_id`` and ``line`` as SequenceFiles. Null lines become empty strings.

    ``compressed`` enables block-level DEFLATE compression, which keeps the files splittable.
    """
    records = lines.select(
        F.col("line_id").cast("bigint"), F.coalesce("line", F.lit(""))
    )
    jvm = lines.sparkSession._jvm
    encoder, class_tags = _get_record_encoder_and_tags(jvm)
    factories = jvm.org.apache.spark.WritableFactory
    codec = (
        jvm.org.apache.hadoop.io.compress.DefaultCodec().getClass()
        if compressed
        else None
    )
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        getattr(records._jdf, "as")(encoder).rdd(),
        *class_tags,
        factories.longWritableFactory(),
        factories.stringWritableFactory(),
    ).saveAsSequenceFile(path, jvm.scala.Option.apply(codec))


def _read_headers_and_sizes(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, tuple[bytes, int]]:
    """Read each file's header bytes and size on the executors, using Arrow.

    Spark has no header-only reader. To avoid a full scan, the driver reads the headers as a
    fallback, but only on file systems that require a Hadoop client.
    """
    length = len(SEQUENCE_FILE_MAGIC)

    def read_on_executor(file_system: FileSystem, file: str) -> tuple[bytes, int]:
        with file_system.open_input_file(file) as stream:
            return stream.read(length), stream.size()

    def read_on_driver(file: str) -> tuple[bytes, int]:
        return HadoopFiles(spark).leading_bytes(file, length), HadoopFiles(spark).size(
            file
        )

    return HadoopFiles(spark).visit(
        files, FILES_PER_TASK, read_on_executor, read_on_driver
    )


def _read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths).select(
        F.expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS file"),
        F.expr("_metadata.file_block_start AS split"),
        F.monotonically_increasing_id().alias("row_id"),
        F.expr("bigint(null) AS line_id"),
        F.col("value").alias("line"),
    )


def _read_sequence_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    encoder, class_tags = _get_record_encoder_and_tags(spark._jvm)
    converters = spark._jvm.org.apache.spark.WritableConverter
    # Hadoop splits the path list on commas outside braces, ignoring escapes, so hex-encode both.
    encoded_paths = [
        re.sub(r",|\\[{}]", lambda m: rf"[\x{ord(m[0][-1]):x}]", path) for path in paths
    ]
    records = spark._jsc.sc().sequenceFile(
        ",".join(encoded_paths),
        spark.sparkContext.defaultParallelism,
        *class_tags,
        converters.longWritableConverterFn(),
        converters.stringWritableConverterFn(),
    )
    df = DataFrame(spark._jsparkSession.createDataset(records, encoder).toDF(), spark)
    return df.selectExpr(
        "input_file_name() AS file",
        "input_file_block_start() AS split",
        "monotonically_increasing_id() AS row_id",
        "_1 AS line_id",
        "_2 AS line",
    )


def _get_record_encoder_and_tags(jvm):
    """Return the ``(Long, String)`` encoder and class tags for Spark's Scala SequenceFile API.

    The Python API would pickle every record through a Python worker and write small keys as
    32-bit integers.
    """
    encoders = jvm.org.apache.spark.sql.Encoders
    key_encoder = encoders.scalaLong()
    value_encoder = encoders.STRING()
    return encoders.tuple(key_encoder, value_encoder), (
        key_encoder.clsTag(),
        value_encoder.clsTag(),
    )
