"""Spark session configuration and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# These do not affect results. They speed up jobs, reduce console noise and allow reading nanosecond timestamps.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    HUGE_METHOD_LIMIT_KEY: "8000",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("farepick").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    At Spark's 64 MB default, the JVM and the Python worker allocate new memory for every batch of wide rows
    and block on each other.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, _BATCH_BYTES)


def configure_for_wide_rows(spark: SparkSession) -> None:
    """Limit the Arrow batch size and the codegen method size, unless the session already sets them.

    On wide rows, whole-stage codegen produces methods too large to JIT-compile, so the JVM interprets them.
    """
    limit_arrow_batch_size(spark)
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, SESSION_DEFAULTS[HUGE_METHOD_LIMIT_KEY])


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
