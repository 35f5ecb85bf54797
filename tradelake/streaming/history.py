"""Streaming jobs that keep the history and snapshot tables up to date."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradelake.datasets import (
    DEFAULT_HISTORY_DATASETS,
    ORDER_SNAPSHOTS,
    POSITION_SNAPSHOTS,
    SNAPSHOT_RUNS,
    get_history_datasets,
)
from tradelake.jobs.recording import RECORD_TABLES, record_runs
from tradelake.jobs.update import store_newer_versions
from tradelake.operators.joins import semi_join_keys
from tradelake.operators.selection import Symbols
from tradelake.sources.feed import Feed
from tradelake.sources.store import Store
from tradelake.staging import cached
from tradelake.streaming.runner import start_stream


def start_history_updates(
    feed: Feed,
    store: Store,
    datasets: Iterable[str] = DEFAULT_HISTORY_DATASETS,
    interval_seconds: float | None = None,
    keep_going: bool = False,
) -> list[StreamingQuery]:
    """Upsert each dataset's incoming rows into its table, with one query per dataset.

    The row with the highest ``ingest_seq`` per key is kept, regardless of arrival order. Every attempt is
    recorded in the store's ``UpdateLog``. With ``keep_going``, recoverable failures are logged and retried
    instead of stopping the query.
    """
    return [
        start_stream(
            feed.stream(dataset),
            store,
            dataset.name,
            partial(store_newer_versions, store, dataset),
            interval_seconds,
            keep_going,
        )
        for dataset in get_history_datasets(datasets)
    ]


def start_snapshot_recording(
    feed: Feed,
    store: Store,
    symbols: Symbols | None = None,
    records: Collection[str] = tuple(RECORD_TABLES),
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Write runs, positions and orders to the five snapshot tables exactly once, regardless of arrival order.

    Each incoming row triggers a write of any data not yet stored for its run. Rows that arrive before their
    run are deferred until it arrives.
    """

    def record_batch(batch: DataFrame) -> None:
        if feed.has(SNAPSHOT_RUNS):
            with cached(batch.distinct()) as run_ids:
                record_runs(
                    semi_join_keys(feed.read(SNAPSHOT_RUNS), run_ids),
                    feed,
                    store,
                    symbols,
                    records,
                )

    datasets = SNAPSHOT_RUNS, POSITION_SNAPSHOTS, ORDER_SNAPSHOTS
    run_id_streams = [feed.stream(dataset).select("run_id") for dataset in datasets]
    return start_stream(
        reduce(DataFrame.union, run_id_streams),
        store,
        "snapshots",
        record_batch,
        interval_seconds,
    )
