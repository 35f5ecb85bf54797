"""Load a new store from the feed, in a single batch or through incremental updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tradelake.datasets import (
    HISTORY_DATASETS,
    HISTORY_DEALS,
    HISTORY_ORDERS,
    RATES,
    SERIES_KEYS,
    SYMBOLS,
    TICKS,
    TIMEFRAMES,
)
from tradelake.functions.times import TimeLike
from tradelake.jobs import backfill, collect, metadata, recording, update
from tradelake.jobs.monitoring import UpdateLog
from tradelake.jobs.views import create_deal_views
from tradelake.operators import cursors
from tradelake.operators.joins import union_with_label
from tradelake.operators.selection import series_table
from tradelake.plans import market
from tradelake.plans.defaults import (
    BAR_COLUMNS,
    CURSOR_FALLBACK,
    DEAL_COLUMNS,
    ORDER,
    TICK_COLUMNS,
    UPDATE_END_TIMES,
)
from tradelake.sources.feed import Feed
from tradelake.sources.store import Store
from tradelake.staging import cached, make_scratch_path
from tradelake.streaming.gauges import start_latest_quotes
from tradelake.streaming.runner import await_all


def rate_cursors(
    spark: SparkSession, data_dir: str, fallback: TimeLike = CURSOR_FALLBACK
) -> DataFrame:
    """Return the start time of the next update for each listed symbol and timeframe."""
    feed = Feed(spark, data_dir)
    requested_series = series_table(
        spark, feed.listed_symbols(), feed.timeframes().codes
    )
    return cursors.series_cursors(feed.read(RATES), requested_series, fallback)


def deal_cursors(
    spark: SparkSession, data_dir: str, fallback: TimeLike = CURSOR_FALLBACK
) -> DataFrame:
    """Return the start time of the next deal update per symbol, for account events, and for all deals."""
    feed = Feed(spark, data_dir)
    deals = (
        feed.current(HISTORY_DEALS)
        .groupBy("symbol", "type")
        .agg(F.max("time").alias("time"))
    )
    cursors_by_kind = {
        "symbol": cursors.series_cursors(deals, feed.listed_symbols(), fallback),
        "account_events": cursors.account_event_cursor(deals, fallback).withColumn(
            "symbol", lit("")
        ),
        "shared": cursors.shared_cursor(deals, fallback).withColumn("symbol", lit("")),
    }
    return union_with_label(cursors_by_kind, "cursor_kind")


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving bars and corrections behind each series' cursor. Only streaming is guaranteed to load them."""
    return cursors.summarize_late_arrivals(
        Feed(spark, data_dir).read(RATES), SERIES_KEYS
    )


def collect_history(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = "2025-03-04",
    end: TimeLike = "2025-03-14T23:00",
) -> DataFrame:
    """Load a date range of all datasets into a new store; return row counts and time ranges per dataset and symbol."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    collect.collect_history(
        feed,
        store,
        feed.listed_symbols(),
        start,
        end,
        HISTORY_DATASETS,
        with_views=True,
    )
    stored_dfs = {
        name: df.select("symbol", col(HISTORY_DATASETS[name].time_column).alias("time"))
        for name, df in store.read_all().items()
    }
    time_range_aggs = (
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return (
        union_with_label(stored_dfs, "dataset")
        .groupBy("dataset", "symbol")
        .agg(count("*").alias("row_count"), *time_range_aggs)
    )


def _build_backfilled_store(
    spark: SparkSession, data_dir: str, ends: Sequence[TimeLike], **settings
) -> Store:
    """Create a store and run one incremental update of the listed symbols for each end time in ``ends``."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    with cached(feed.listed_symbols()) as symbols:
        for end in ends:
            update.update_history(feed, store, symbols, end=end, **settings)
    return store


def update_history(
    spark: SparkSession, data_dir: str, ends: Sequence[TimeLike] = UPDATE_END_TIMES
) -> DataFrame:
    """Incrementally load bars, orders and deals; return the log of rows fetched, rows stored and durations."""
    store = _build_backfilled_store(
        spark, data_dir, ends, include_account_events=False, count_stored=True
    )
    create_deal_views(store)
    log_df = UpdateLog(store).read().withColumnRenamed("rows_written", "rows_fetched")
    return log_df.select(
        "run_end", "dataset", "rows_fetched", "rows_stored", "duration_seconds"
    )


def update_rates(
    spark: SparkSession, data_dir: str, ends: Sequence[TimeLike] = UPDATE_END_TIMES
) -> DataFrame:
    """Incrementally load bars from each series' cursor and return the stored rows."""
    store = _build_backfilled_store(
        spark, data_dir, ends, datasets=[RATES.name], with_catalog=False
    )
    return store.table(RATES.name).read().select(*BAR_COLUMNS)


def update_ticks(
    spark: SparkSession, data_dir: str, ends: Sequence[TimeLike] = UPDATE_END_TIMES
) -> DataFrame:
    """Incrementally load ticks from each symbol's cursor and return the stored rows."""
    return (
        _build_backfilled_store(spark, data_dir, ends, datasets=[TICKS.name])
        .table(TICKS.name)
        .read()
        .select(*TICK_COLUMNS)
    )


def update_deals(
    spark: SparkSession, data_dir: str, ends: Sequence[TimeLike] = UPDATE_END_TIMES
) -> DataFrame:
    """Incrementally load deals, with one cursor per symbol and one for account events, and return the stored rows."""
    store = _build_backfilled_store(
        spark, data_dir, ends, datasets=[HISTORY_DEALS.name]
    )
    create_deal_views(store)
    return (
        store.table(HISTORY_DEALS.name)
        .read()
        .select(*DEAL_COLUMNS, "commission", "swap", "fee")
    )


def update_orders(
    spark: SparkSession,
    data_dir: str,
    ends: Sequence[TimeLike] = UPDATE_END_TIMES,
    lookback_hours: float = 168,
) -> DataFrame:
    """Incrementally load orders, refetching the lookback window on each run, and return the stored rows."""
    store = _build_backfilled_store(
        spark,
        data_dir,
        ends,
        datasets=[HISTORY_ORDERS.name],
        lookback_hours=lookback_hours,
    )
    return store.table(HISTORY_ORDERS.name).read().select(*ORDER)


def snapshot_symbol_metadata(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[TimeLike] = (
        "2025-03-05T12:00",
        "2025-03-14T12:00",
        "2025-03-14T12:00",
    ),
) -> DataFrame:
    """Snapshot the metadata of every listed or quoted symbol at each of ``moments`` and return the stored rows."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    with cached(
        feed.read(SYMBOLS)
        .select("symbol")
        .union(feed.read(TICKS).select("symbol"))
        .distinct()
    ) as symbols:
        for snapshot_time in moments:
            metadata.snapshot_symbols(feed, store, symbols, snapshot_time)
    return store.table(SYMBOLS.name).read()


def record_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all snapshot runs in a new store and return each snapshot table's row count per run."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    recording.record_snapshots(feed, store, feed.listed_symbols())
    return recording.count_rows_per_run(store)


def backfill_history_gaps(
    spark: SparkSession, data_dir: str, moment: TimeLike = "2025-03-14T12:00"
) -> DataFrame:
    """Load the bars received as of ``moment``, backfill their gaps from the full feed and return the result per gap."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    store.table(RATES.name).write(feed.as_of(moment).read(RATES), key=RATES.key)
    return backfill.backfill_gaps(
        feed, store, f"{make_scratch_path(spark, 'export')}/backfill.parquet"
    )


def report_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's bars and latest quotes into a new store and build the series overview from it."""
    feed = Feed(spark, data_dir)
    store = Store(spark, make_scratch_path(spark, "store"))
    store.table(RATES.name).write(feed.read(RATES), key=RATES.key)
    if feed.has(TIMEFRAMES):
        store.table(TIMEFRAMES.name).write(feed.read(TIMEFRAMES))
    await_all([start_latest_quotes(feed.stream(TICKS), store)])
    return market.series_overview(spark, store)
