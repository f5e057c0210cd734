"""Spark session configuration and utilities."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

# The jobs depend on these options: dates are in UTC, AQE splits skewed joins at runtime, and
# Parquet timestamps have the statistics that time filters need to skip row groups.
REQUIRED_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Always read each bucket in a single task, so copying it does not increase its file count.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}

# Applied only if not already set on the session.
PREFERRED_OPTIONS = {
    # Prefer shuffled hash join to sort-merge join when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Approximate factor by which compressed Parquet data expands in a shuffle or broadcast.
PARQUET_EXPANSION_FACTOR = 4
INPUT_BYTES_PER_PARTITION = 128 * 2**20 // PARQUET_EXPANSION_FACTOR
# Above this, shuffle block overhead costs more than larger partitions. Also Spark's bucket limit.
MAX_PARTITIONS = 100_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Recommended options that can only be set at session startup.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The jobs share most of their generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("giftwright")
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**STARTUP_OPTIONS, **(options or {})})
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred options. All readers call this, so any session works."""
    for name, value in REQUIRED_OPTIONS.items():
        spark.conf.set(name, value)
    for name, value in PREFERRED_OPTIONS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size, allowing for expansion, fits the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(estimated_bytes)) * PARQUET_EXPANSION_FACTOR <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size.

    AQE coalesces small partitions but never adds more, so the count is only ever increased.
    """
    required_partitions = min(input_bytes // INPUT_BYTES_PER_PARTITION, MAX_PARTITIONS)
    if required_partitions > shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, required_partitions)


@contextmanager
def temporary_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Set session options within a ``with`` block and restore the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def release_driver_memory(spark: SparkSession) -> None:
    """Release driver memory still held after jobs complete.

    Spark cleans up broadcasts only after garbage collection, which it triggers every 30 minutes.
    Native memory freed by the JVM is not returned to the OS until the native heap is trimmed.
    """
    # Collect Python objects first, since they hold references to query plans in the JVM.
    gc.collect()
    spark._jvm.System.gc()
    # Native heap trimming is only supported by recent JVMs on Linux.
    with suppress(Py4JJavaError):
        _trim_native_memory(spark)


def _trim_native_memory(spark: SparkSession) -> None:
    """Run the in-process equivalent of ``jcmd <pid> System.trim_native_heap``."""
    jvm = spark._jvm
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    # Py4J cannot resolve this method on the instance, so look it up on the interface by reflection.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs in a thread pool, so that large jobs do not block small ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
