"""A one-off load of a date range into a store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tradelake.arguments import require_choice
from tradelake.datasets import (
    DEFAULT_HISTORY_DATASETS,
    RATES,
    SYMBOLS,
    TICKS,
    Dataset,
    get_history_datasets,
)
from tradelake.errors import TableExistsError
from tradelake.functions.timeframes import Timeframe
from tradelake.functions.times import TimeLike, utc_range
from tradelake.functions.trading import has_tick_flags
from tradelake.jobs.views import create_deal_views
from tradelake.operators.normalize import to_storage_format
from tradelake.operators.quotes import metadata_snapshot
from tradelake.operators.scans import rates_range, scan_range
from tradelake.operators.selection import Symbols, materialize_symbols
from tradelake.session import run_concurrently
from tradelake.sources.feed import Feed
from tradelake.sources.store import WRITE_MODES, Store


def collect_history(
    feed: Feed,
    store: Store,
    symbols: Symbols,
    start: TimeLike,
    end: TimeLike,
    datasets: Iterable[str] = DEFAULT_HISTORY_DATASETS,
    timeframe: Timeframe = "M1",
    tick_flags: int | str = "ALL",
    if_exists: str = "fail",
    with_views: bool = False,
) -> dict[str, int]:
    """Write one table per dataset with the rows for ``symbols`` from ``start`` to ``end``, inclusive.

    The ``symbols`` dataset gets each symbol's metadata as of ``end``. ``append`` mode does not deduplicate,
    and ``fail`` mode raises before any write if a table exists. Returns the number of rows written per dataset.
    """
    require_choice("write mode", if_exists, WRITE_MODES)
    start, end = utc_range(start, end)
    timeframe_code = feed.timeframes().resolve(timeframe)
    tick_filter = has_tick_flags(tick_flags)
    selected_datasets = get_history_datasets(datasets)
    existing_tables = [
        dataset.name
        for dataset in selected_datasets
        if store.table(dataset.name).exists()
    ]
    if existing_tables and if_exists == "fail":
        raise TableExistsError(f"the store already has {', '.join(existing_tables)}")
    symbols = materialize_symbols(symbols)

    def read_dataset(dataset: Dataset) -> DataFrame:
        if dataset == SYMBOLS:
            return metadata_snapshot(feed.read_checked(dataset), symbols, end)
        source_df = feed.read_checked(dataset, about=start)
        if dataset == RATES:
            return rates_range(source_df, timeframe_code, start, end, symbols)
        df = scan_range(source_df, dataset, start, end, symbols)
        return df.filter(tick_filter) if dataset == TICKS else to_storage_format(df)

    def write_dataset(dataset: Dataset) -> tuple[str, int]:
        return dataset.name, store.table(dataset.name).write(
            read_dataset(dataset), if_exists
        )

    rows_written = dict(run_concurrently(store.spark, write_dataset, selected_datasets))
    if with_views:
        create_deal_views(store)
    return rows_written
