"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from changefold.sources.tables import FILES_PER_TASK

# Concurrent writers keep one file open per table partition, so tasks can skip the pre-write sort.
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_DEFAULTS = {
    _MAX_WRITERS_KEY: str(FILES_PER_TASK),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Every batch and trigger runs the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``config`` or spark-submit."""
    config = {**_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName("changefold").config(map=config).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Apply ``build_session``'s concurrent writer setting to an existing session, if unset."""
    if spark.conf.get(_MAX_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_WRITERS_KEY, _DEFAULTS[_MAX_WRITERS_KEY])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently to use otherwise idle cores, and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
