"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Updates and streaming micro-batches rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Stored tables are partitioned by day. Listing a few months of partitions is faster on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tradelake", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a SparkSession tuned for this library's jobs.

    The jobs also work with any other session. Cluster sizing is left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **settings}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently over a small number of items, so straggler tasks do not leave cores idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(thread_name_prefix="tradelake") as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
