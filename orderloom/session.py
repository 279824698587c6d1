"""Helpers for creating a SparkSession and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load compiles more than the default 100 cached plans, and streams rerun them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

_STREAMED_BYTES_PER_CORE = 256 * 2**20


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("orderloom")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


def build_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in micro-batches sized to the cluster.

    By default Spark skips files modified over a week before the newest, which can affect moved or
    restored files. Accepting files of any age means that the stream tracks every file name.
    """
    max_batch_bytes = _STREAMED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d")


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a one-row DataFrame with a column per keyword, without starting a Python worker."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised, so no writes are still in
    progress when the caller records a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
