"""Spark session creation, configuration and execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from copy import copy
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The same plans run repeatedly across iterations, months and micro-batches. These three
    # settings let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use small pages: every sort and aggregation zeroes a full memory page, and most of them
    # only hold a few stations.
    "spark.buffer.pageSize": "4m",
}
WIDE_ROWS_PER_BATCH = 8

_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these settings or the time zone."""
    builder = SparkSession.builder.appName("spokework")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Return a context manager that applies any `settings` not already set on the session."""
    missing = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return with_settings(spark, missing)


def scan_wide_rows(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    rows_per_batch: int = WIDE_ROWS_PER_BATCH,
) -> DataFrame:
    """Scan a Parquet table whose rows hold entire documents, using a small reader batch size.

    Spark's default batch of 4,096 such rows does not fit in memory. A scan takes its batch size
    from the session that created it, regardless of when it runs. Creating this scan in a cloned
    session avoids slowing down other scans.
    """
    cloned_session = copy(spark)
    batch_size = min(rows_per_batch, int(spark.conf.get(_BATCH_SIZE_KEY)))
    cloned_session._jsparkSession = spark._jsparkSession.cloneSession()
    cloned_session._jsparkSession.conf().set(_BATCH_SIZE_KEY, str(batch_size))
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(
            spark._jsparkSession, scan(cloned_session)._jdf.logicalPlan()
        ),
        spark,
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
