"""Helpers for materializing and caching intermediate results that are reused."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tradelake.sources.paths import Location

_STAGED_LOCATIONS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_TEMPORARY_STAGES: ContextVar[list[DataFrame]] = ContextVar("temporary_stages")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path that every executor can reach, inside the folder named by ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_scratch_dir()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tradelake-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives the planner exact size statistics.
    That matters when joining an aggregate to a large table: Spark estimates the aggregate's size from its input,
    and has already shuffled the large table by the time runtime statistics show that a broadcast join was possible.

    The files are kept until ``release`` is called or the application exits. Upstream shuffle files are
    cleaned up immediately.
    """
    spark = rows.sparkSession
    location = Location(spark, make_scratch_path(spark, "stage"))
    with _use_default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(location.path, compression="zstd")
    location.filesystem.deleteOnExit(location.hadoop_path)
    staged_df = spark.read.schema(rows.schema).parquet(location.path)
    _STAGED_LOCATIONS[staged_df] = location
    _TEMPORARY_STAGES.get([]).append(staged_df)
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in staged_dfs:
        location = _STAGED_LOCATIONS.pop(df)
        location.filesystem.cancelDeleteOnExit(location.hadoop_path)
        location.filesystem.delete(location.hadoop_path, True)


def is_materialized(rows: DataFrame) -> bool:
    return rows in _STAGED_LOCATIONS


@contextmanager
def temporary_stages() -> Iterator[list[DataFrame]]:
    """On exit, release the DataFrames materialized in the block, except those removed from the yielded list."""
    staged_dfs: list[DataFrame] = []
    token = _TEMPORARY_STAGES.set(staged_dfs)
    try:
        yield staged_dfs
    finally:
        _TEMPORARY_STAGES.reset(token)
        release(*filter(is_materialized, staged_dfs))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions in the block. Lost partitions are recomputed.

    By default Spark caches one partition per shuffle partition regardless of row count, which produces
    small files on write. Partition coalescing is enabled here unless the session config overrides it.
    """
    with _use_default_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to a few megabytes in the block, unless the session sets its own limit.

    Each task holds several buffers of that size off-heap, where Spark can neither track nor spill them.
    """
    with _use_default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4000000"
    ):
        yield


@contextmanager
def _use_default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session has already set it."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)
