"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

# Master, memory, shuffle partitions and spark.checkpoint.dir are configured per deployment.
SETTINGS = {
    # Let AQE split skewed partitions and use a shuffled hash join when partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Lines cost far more to parse than to read, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Iterations and micro-batches repeat the same plans, so reuse code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state retains every message ID, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "lexikin", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with ``SETTINGS`` and any overrides."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (settings or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on each item in a thread pool, so that the Spark jobs share the cluster.

    Results are returned in input order. The first failure is raised after running jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> tuple:
    """Run independent jobs with ``run_concurrently`` and return their results as a tuple."""
    return tuple(run_concurrently(spark, lambda job: job(), jobs))
