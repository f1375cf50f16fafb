"""Spark session configuration and helpers for running Spark actions concurrently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Performance and cleanup settings only; none of them affects results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stages and micro-batches repeat the same plans. The codegen cache is per class loader and
    # holds only 100 classes by default, and artifact isolation gives each stream its own loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("stayledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's helpers with the tasks that use them, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a copy of the session with a job-specific number of shuffle partitions."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name) or name.startswith("spark.stayledger."):
            session.conf.set(name, value)
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, num_partitions)
    return session


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
