"""Helpers for creating a Spark session, overriding its configuration and running concurrent jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8

_override_lock = threading.Lock()
_override_users: Counter[tuple[int, str]] = Counter()
_overridden_values: dict[tuple[int, str], str | None] = {}


def build_session(
    app_name: str = "logwharf", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. Master, memory and shuffle partitions come from ``spark-submit``."""
    defaults = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. The first failure is raised after all have finished."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: object, unless_set: bool = False
) -> Iterator[None]:
    """Temporarily override a session setting.

    Overrides are reference-counted across threads: the first to enter sets the value, and the last to exit
    restores the original.
    """
    override_key = (id(spark), key)
    with _override_lock:
        if not _override_users[override_key]:
            _overridden_values[override_key] = spark.conf.get(key, None)
            if not unless_set or _overridden_values[override_key] is None:
                spark.conf.set(key, str(value))
        _override_users[override_key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _override_users[override_key] -= 1
            if not _override_users[override_key]:
                del _override_users[override_key]
                original_value = _overridden_values.pop(override_key)
                if original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing at one task per core. Given many paths, Spark otherwise runs one task per path."""
    cores = spark.sparkContext.defaultParallelism
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size. With large payloads, each Python worker would hold 64 MB batches by default."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m", unless_set=True
    )


def preserve_write_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit AQE coalescing of small partitions when writing many folders.

    Each folder incurs the overhead of writing a file, however little data it holds.
    """
    return session_setting(
        spark,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "4k",
        unless_set=True,
    )
