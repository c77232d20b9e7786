"""Indexed storage for sparse vectors, where lookup I/O scales with the vectors requested.

Rows are sorted by a hash of their lexeme (the *key*) and written to files of bounded size. A
manifest records each file's min and max key for file pruning. Lookup keys are pushed down to the
scan, where Parquet footer statistics prune row groups in the same way.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.sources.files import HadoopFiles, escape_glob
from lexikin.sources.scratch import materialize, release
from lexikin.sources.tables import COMPACT_CODEC, read_parquet

MANIFEST_FILE = "_manifest.json"
ROW_GROUPS_PER_FILE = 64
MIN_ROW_GROUP_ROWS = 128

# Parquet prunes on only the min and max of a long IN list, so push keys down as short OR chains.
KEYS_PER_SCAN = 256

# Lookups with more keys than this fall back to a semi-join.
MAX_PUSHED_KEYS = 64 * KEYS_PER_SCAN

# Both filters cost an extra read per row group and are redundant with the footer statistics.
_READ_OPTIONS = {
    "parquet.filter.dictionary.enabled": False,
    "parquet.filter.columnindex.enabled": False,
}


class VectorIndex:
    """A vector table that uses file and row group pruning for lookups."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = json.loads(HadoopFiles(spark).read_text(f"{folder}/{MANIFEST_FILE}"))
        self._files = manifest["files"]
        reader = spark.read.schema(manifest["schema"]).options(**_READ_OPTIONS)
        self._rows = reader.parquet(escape_glob(folder))

    @classmethod
    def write(
        cls,
        vectors: DataFrame,
        folder: str,
        group_rows: int | None = None,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "VectorIndex":
        """Write vectors to a new folder. A large vector can span multiple tasks and files.

        By default, row group size and file count scale with the square root of the row count.
        ``derive`` computes the columns to store. It runs after the sort to avoid shuffling wide
        columns that can be derived from narrow ones.
        """
        spark = vectors.sparkSession
        materialized_df = materialize(vectors, compression=COMPACT_CODEC)
        key = F.xxhash64("lexeme")
        group_rows = group_rows or max(
            isqrt(materialized_df.count()) // 8, MIN_ROW_GROUP_ROWS
        )
        write_options = {
            "maxRecordsPerFile": group_rows * ROW_GROUPS_PER_FILE,
            "parquet.block.row.count.limit": group_rows,
        }
        keyed_df = derive(materialized_df.orderBy(key, "lexeme", "feature")).withColumn(
            "key", key
        )
        keyed_df.write.options(**write_options).parquet(folder)
        release(materialized_df)
        grouped_by_file = read_parquet(spark, folder, keyed_df.schema).groupBy(
            "_metadata.file_name"
        )
        key_ranges = grouped_by_file.agg(F.min("key"), F.max("key")).collect()
        manifest = {"schema": keyed_df.schema.toDDL(), "files": sorted(key_ranges)}
        HadoopFiles(spark).write_text(f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))
        return cls(spark, folder)

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """Return the vectors for each ``lexeme`` in ``wanted``, including any hash collisions."""
        keys_df = wanted.select(F.xxhash64("lexeme").alias("key")).distinct()
        keys = sorted(row.key for row in keys_df.take(MAX_PUSHED_KEYS + 1))
        if len(keys) > MAX_PUSHED_KEYS:
            return self._rows.join(keys_df, "key", "left_semi").drop("key")
        offsets = range(0, len(keys), KEYS_PER_SCAN)
        scans = [
            self._scan(keys[offset : offset + KEYS_PER_SCAN]) for offset in offsets
        ]
        return reduce(DataFrame.union, scans or [self._scan([])])

    def _scan(self, keys: list[int]) -> DataFrame:
        file_names = [
            f"'{name}'"
            for name, min_key, max_key in self._files
            if bisect_left(keys, min_key) < bisect_right(keys, max_key)
        ]
        key_predicate = " OR ".join(f"key = {key}L" for key in keys)
        predicate = (
            f"_metadata.file_name IN ({', '.join(file_names)}) AND ({key_predicate})"
        )
        return self._rows.filter(predicate if file_names else "false").drop("key")
