"""Spark session setup, library configuration and concurrent job submission."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.itinera.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_BATCH_BYTES_KEY = "spark.itinera.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 16 << 30
MAX_WHOLE_FILE_BYTES_KEY = "spark.itinera.maxWholeFileBytes"
DEFAULT_MAX_WHOLE_FILE_BYTES = 32 << 20
STATE_BUCKETS_KEY = "spark.itinera.stateBuckets"
TREE_TASKS_KEY = "spark.itinera.treeTasks"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A batch run generates several hundred classes, and a stream reuses the same ones in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library also works with any other session and preserves its SQL settings."""
    builder = SparkSession.builder.appName("itinera").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of new files that one micro-batch reads from a source."""
    return int(spark.conf.get(MAX_BATCH_BYTES_KEY, str(DEFAULT_MAX_BATCH_BYTES)))


def max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a delivered file read whole by one task; larger files are split across tasks."""
    return int(
        spark.conf.get(MAX_WHOLE_FILE_BYTES_KEY, str(DEFAULT_MAX_WHOLE_FILE_BYTES))
    )


def state_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new keyed streaming state table; defaults to one per shuffle partition."""
    return int(spark.conf.get(STATE_BUCKETS_KEY, str(shuffle_partitions(spark))))


def tree_tasks(spark: SparkSession) -> int | None:
    """Return the number of tasks used to fit a tree model, or None to derive it from the row count."""
    return int(spark.conf.get(TREE_TASKS_KEY, "0")) or None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[Name, Callable[[], Result]],
    max_workers: int | None = None,
) -> dict[Name, Result]:
    """Run independent Spark jobs concurrently, so that low-parallelism stages do not leave executors idle."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
