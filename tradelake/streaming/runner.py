"""Checkpoint, trigger and batch retry handling shared by all streaming jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradelake.arguments import require_non_negative
from tradelake.errors import ConcurrentWriteError
from tradelake.sources.store import Store
from tradelake.staging import temporary_stages

logger = logging.getLogger(__name__)

# Storage and Spark job failures may be transient. Schema, plan and value errors would recur on every retry.
RECOVERABLE_ERRORS = (OSError, Py4JJavaError, ConcurrentWriteError)

_MIN_RETRY_SECONDS = 1.0


def start_stream(
    df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    interval_seconds: float | None = None,
    keep_going: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows in ``df``.

    The checkpoint advances only after ``process_batch`` returns, so a batch may be replayed and
    ``process_batch`` must be idempotent. A failure stops the query, and the batch is retried on restart.
    With ``keep_going``, a recoverable failure is logged instead, and the batch is retried after the interval.
    """
    require_non_negative(interval_seconds=interval_seconds or 0)
    query: StreamingQuery | None = None

    def process_with_retry(batch: DataFrame, batch_id: int) -> None:
        while True:
            try:
                with temporary_stages():
                    process_batch(batch)
                return
            except RECOVERABLE_ERRORS:
                if not keep_going or (query is not None and not query.isActive):
                    raise
                logger.exception(
                    "batch %d of %s failed and will be tried again", batch_id, name
                )
                time.sleep(max(interval_seconds or 0, _MIN_RETRY_SECONDS))

    writer = df.writeStream.outputMode("update").foreachBatch(process_with_retry)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(interval_seconds * 1_000)} milliseconds"
        )
    query = writer.start(checkpointLocation=f"{store.path}/_checkpoints/{name}")
    return query


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
