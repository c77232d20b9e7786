"""Share data between an operator's stages through broadcasts and materialized DataFrames."""

import pickle
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from lexikin.sources.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


class _PickleByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size object along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files immediately."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each job ends. The last thread to exit restores the session config."""
    with _lock:
        _original_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, _original_settings.pop(spark))
