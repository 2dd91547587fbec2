"""Spark session defaults and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Write the tables of several systems in a single pass without sorting by system first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A run repeats the same few plans across many tables and batches, so reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Jobs that finish within this many seconds of the first completion are yielded in the same batch.
BATCH_WAIT_SECONDS = 5


def build_session(
    app_name: str = "veilhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Call ``func`` on each item concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [_submit(pool, spark, func, item) for item in items]
        return [future.result() for future in futures]


def iter_completed_batches[T](
    spark: SparkSession, func: Callable[[T], None], items: Iterable[T]
) -> Iterator[list[T]]:
    """Call ``func`` on each item concurrently and yield batches of items as they succeed.

    A failure does not cancel the other items. It is raised after all successful items have been yielded.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {_submit(pool, spark, func, item): item for item in items}
        pending = set(futures)
        while pending:
            wait(pending, return_when=FIRST_COMPLETED)
            completed, pending = wait(pending, timeout=BATCH_WAIT_SECONDS)
            if succeeded := [
                futures[future] for future in completed if future.exception() is None
            ]:
                yield succeeded
        for future in futures:
            future.result()


def _submit[T, R](
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable[[T], R], item: T
) -> Future[R]:
    """Submit a call that inherits the caller's job group and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(func), item)
