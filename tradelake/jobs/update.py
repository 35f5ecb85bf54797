"""Incremental store updates that resume each series from its latest stored row.

Progress is derived from the store alone, and each dataset is written atomically, so an interrupted
run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.arguments import require_positive
from tradelake.datasets import (
    DEFAULT_HISTORY_DATASETS,
    HISTORY_DEALS,
    RATES,
    SERIES_KEYS,
    SYMBOLS,
    Dataset,
    get_history_datasets,
)
from tradelake.functions.timeframes import Timeframe
from tradelake.functions.times import TimeLike, as_timestamp, utc_or_now
from tradelake.jobs.metadata import snapshot_symbols
from tradelake.jobs.monitoring import UpdateLog, UpdateRecord
from tradelake.jobs.views import create_deal_views
from tradelake.operators.cursors import (
    account_event_cursor,
    rows_from_cursors,
    series_cursors,
)
from tradelake.operators.dedup import (
    keep_last_of_keys,
    keep_last_selected,
    get_newer_versions,
)
from tradelake.operators.joins import get_column_bounds
from tradelake.operators.normalize import to_storage_format
from tradelake.operators.selection import (
    Symbols,
    series_table,
    symbol_table,
    time_between,
)
from tradelake.operators.series import series_names
from tradelake.session import run_concurrently
from tradelake.sources.feed import Feed
from tradelake.sources.store import Store, Table
from tradelake.staging import cached, materialize

SERIES_CATALOG = "series_catalog"


def update_history(
    feed: Feed,
    store: Store,
    symbols: Symbols,
    datasets: Iterable[str] = DEFAULT_HISTORY_DATASETS,
    timeframes: Sequence[Timeframe] | None = None,
    lookback_hours: float = 24,
    end: TimeLike | None = None,
    include_account_events: bool = True,
    with_catalog: bool = True,
    with_views: bool = False,
    count_stored: bool = False,
) -> list[UpdateRecord]:
    """Incrementally load ``datasets`` up to ``end`` (default: now) and return the log record for each.

    A series with no stored rows starts ``lookback_hours`` before ``end``. Orders always use this lookback
    window: they can change after setup, so they have no cursor. ``include_account_events`` also loads
    account events such as deposits, using a separate cursor. ``with_catalog`` overwrites the series catalog.
    ``count_stored`` logs each table's row count, which requires scanning its keys.
    """
    require_positive(lookback_hours=lookback_hours)
    end, known_timeframes, selected_datasets = (
        utc_or_now(end),
        feed.timeframes(),
        get_history_datasets(datasets),
    )
    plan = _UpdatePlan(
        feed=feed.as_of(end),
        store=store,
        symbols=symbol_table(store.spark, symbols),
        timeframes=known_timeframes.resolve_all(timeframes),
        fallback=end - timedelta(hours=lookback_hours),
        end=end,
        include_account_events=include_account_events,
    )

    def update_dataset(dataset: Dataset) -> UpdateRecord:
        table = store.table(dataset.name)
        with UpdateLog(store).track(dataset.name, end) as record:
            record.rows_written = plan.apply(dataset)
            if with_catalog and dataset == RATES:
                store.table(SERIES_CATALOG).write(
                    series_names(table.newest_times(SERIES_KEYS), known_timeframes),
                    "replace",
                )
            if count_stored:
                record.rows_stored = table.read().count()
        return record

    records = run_concurrently(store.spark, update_dataset, selected_datasets)
    if with_views:
        create_deal_views(store)
    return records


def store_newer_versions(store: Store, dataset: Dataset, rows: DataFrame) -> int:
    """Upsert the ``rows`` that are newer than the stored version of their key, including late-arriving rows."""
    table = store.table(dataset.name)
    with UpdateLog(store).track(dataset.name) as record:
        updates_df = get_newer_versions(
            to_storage_format(rows),
            _read_upsert_candidates(rows, table, dataset),
            dataset.key,
        )
        record.rows_written = table.upsert(updates_df, dataset.key)
    return record.rows_written


def _read_upsert_candidates(
    rows: DataFrame, table: Table, dataset: Dataset
) -> DataFrame | None:
    """Read the stored rows that ``rows`` may replace, pruning by date when the key includes the time column."""
    if (
        dataset.time_column in dataset.key
        and table.exists()
        and (time_range := get_column_bounds(rows, dataset.time_column))
    ):
        return table.read_between(*time_range)
    return table.read_if_exists()


@dataclass(frozen=True)
class _UpdatePlan:
    """Fetch parameters for one run, resolved once and shared by all its datasets."""

    feed: Feed
    store: Store
    symbols: DataFrame
    timeframes: list[int]
    fallback: datetime
    end: datetime
    include_account_events: bool

    def apply(self, dataset: Dataset) -> int:
        if dataset == SYMBOLS:
            return snapshot_symbols(self.feed, self.store, self.symbols, self.end)
        stored_df = self._stored_times(dataset)
        requested_df = (
            series_table(self.store.spark, self.symbols, self.timeframes)
            if dataset == RATES
            else self.symbols
        )
        # Caching gives Spark size statistics for the cursors, so it can broadcast them if they are small enough.
        with cached(
            series_cursors(stored_df, requested_df, self.fallback)
        ) as cursors_df:
            fetched_df = self._fetch(
                dataset, cursors_df, self._event_cursor(dataset, stored_df)
            )
            return self.store.table(dataset.name).upsert(
                to_storage_format(fetched_df), dataset.key
            )

    def _stored_times(self, dataset: Dataset) -> DataFrame | None:
        """Return the stored rows used to compute cursors.

        A replacement bar or tick stays in the same series and never moves back in time, so the high-water
        marks are sufficient. A corrected deal may change symbol or move back in time, so deals need a full
        scan. A single pass serves both the series cursors and the account event cursor.
        """
        table = self.store.table(dataset.name)
        if not table.exists():
            return None
        if series_keys := dataset.key[:-1]:
            return table.newest_times(series_keys)
        stored_df = table.read()
        if "time" not in stored_df.columns:
            return stored_df
        group_columns = [
            column for column in ("symbol", "type") if column in stored_df.columns
        ]
        latest_time = F.max(
            as_timestamp("time", stored_df.schema["time"].dataType)
        ).alias("time")
        return materialize(stored_df.groupBy(group_columns).agg(latest_time))

    def _event_cursor(
        self, dataset: Dataset, stored_df: DataFrame | None
    ) -> datetime | None:
        if dataset != HISTORY_DEALS or not self.include_account_events:
            return None
        return (
            self.fallback
            if stored_df is None
            else account_event_cursor(stored_df, self.fallback).first().start_time
        )

    def _fetch(
        self, dataset: Dataset, cursors_df: DataFrame, event_cursor: datetime | None
    ) -> DataFrame:
        oldest_cursor = cursors_df.agg(F.min("start_time")).first()[0]
        earliest_start = min(
            start
            for start in (oldest_cursor, event_cursor, self.end)
            if start is not None
        )

        def filter_incremental_rows(rows: DataFrame) -> DataFrame:
            in_range_df = rows.filter(
                time_between(rows, dataset.time_column, earliest_start, self.end)
            )
            return rows_from_cursors(
                in_range_df, cursors_df, dataset.time_column, event_cursor
            )

        deduplicate = (
            keep_last_of_keys
            if dataset.time_column in dataset.key
            else keep_last_selected
        )
        return deduplicate(
            self.feed.read_checked(dataset, about=earliest_start),
            dataset.key,
            filter_incremental_rows,
        )
