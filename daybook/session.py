"""Helpers for creating and configuring Spark sessions and choosing task parallelism."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    _STATE_STORE_PROVIDER_KEY: f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that takes its master and resources from ``spark-submit``."""
    merged = {**_COMMON_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("daybook").config(map=merged).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            _STATE_STORE_PROVIDER_KEY: f"{_STATE_PACKAGE}.HDFSBackedStateStoreProvider",
            # Titles and pages are small on disk but CPU-heavy; small partitions keep all cores busy.
            "spark.sql.files.openCostInBytes": str(512 * 1024),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            # Tune for many short tasks: use small memory pages and keep generated code cached.
            "spark.buffer.pageSize": "4m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(settings or {}),
        }
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each action's shuffle files are deleted as soon as it finishes.

    Otherwise they accumulate on executor disks until garbage collection triggers their cleanup.
    """
    return changed_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a task count for the available cores, within approximate per-task size bounds."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_size // min_per_task + 1
    )
    return max(parallelism, math.ceil(total_size / max_per_task))
