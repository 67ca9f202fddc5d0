"""Spark session settings that the library depends on."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These affect correctness, so they are always applied.
REQUIRED_SETTINGS = {
    # Dates, hours and exported timestamps are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A sum that overflows 38 digits must fail rather than return null.
    "spark.sql.ansi.enabled": "true",
}

# These only affect performance, so values already set on the session take precedence.
TUNING_SETTINGS = {
    # A router or a popular token can account for a third of the rows on one side of a join.
    # Split these skewed partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side are below this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default INT96, this type has the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lowercasing hex ids does not need the ICU case mappings, which take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Existence checks for rare rows would otherwise scan a table incrementally in many small jobs.
    "spark.sql.limit.initialNumPartitions": "256",
}

LOCAL_TUNING_SETTINGS = {
    # In local mode, listing directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Task overhead is low in local mode, so even a small shuffle is worth spreading across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A long-running stream must not accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs generate far more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    tuning = TUNING_SETTINGS | (LOCAL_TUNING_SETTINGS if is_local(spark) else {})
    unset = {
        key: value for key, value in tuning.items() if spark.conf.get(key, None) is None
    }
    for key, value in (REQUIRED_SETTINGS | unset).items():
        spark.conf.set(key, value)
    return spark


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("swapmill")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave executors idle.

    Returns the results in input order. If a step fails, its error is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
