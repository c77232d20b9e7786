"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Writing an intermediate result as Parquet has four benefits: it is computed only once, however
often it is read; it survives executor loss; Spark has accurate size statistics when choosing
between a broadcast and a shuffle join; and joins on it start from a plain shuffle, which is the
only case in which adaptive query execution splits skewed partitions.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lexikin.sources.files import TemporaryFolder
from lexikin.sources.tables import write_and_reload, write_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = Lock()
_application_folders: dict[tuple[str, str | None], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, name: str = "table") -> str:
    """Return a new shared storage path, valid until the application or ``scratch_scope`` ends."""
    return f"{_get_current_folder(spark).path}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, **write_options) -> DataFrame:
    """Write a DataFrame to scratch storage and reload it. See ``write_and_reload`` for options."""
    folder = TemporaryFolder(df.sparkSession, _get_current_folder(df.sparkSession).path)
    materialized_df = write_and_reload(df, folder.path, **write_options)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    with scratch_scope(spark):
        materialized_df = write_and_reload(job(), folder.path)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            folder.remove()


def materialize_partitions(
    df: DataFrame, partition_col: str, values: Sequence[str], **write_options
) -> list[DataFrame]:
    """Materialize a DataFrame partitioned by a column and return one DataFrame per value."""
    return list(
        write_partitions(
            df,
            new_scratch_path(df.sparkSession),
            partition_col,
            values,
            **write_options,
        ).values()
    )


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    key = (context.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(
                spark, checkpoint_dir or _get_local_folder(spark)
            )
            _application_folders[key].remove_on_exit()
        return _application_folders[key]


def _get_local_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
