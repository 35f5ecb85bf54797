"""Export extracts and reports to files.

The format (CSV, JSON or Parquet) is inferred from the path's extension unless ``file_format`` is given. Every job
returns the rows as read back from its output files. Bars, ticks, orders and deals are range-partitioned and sorted
by time, so reading their files in filename order yields rows in time order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_last,
    col,
    count_if,
    desc,
    lit,
    try_multiply,
    xxhash64,
)

from tradelake.arguments import require_choice
from tradelake.datasets import (
    BAR_VALUE_COLUMNS,
    DEFAULT_HISTORY_DATASETS,
    HISTORY_DEALS,
    HISTORY_ORDERS,
    ORDER_REQUESTS,
    POSITION_SNAPSHOTS,
    RATES,
    SNAPSHOT_RUNS,
    SYMBOLS,
    TICK_VALUE_COLUMNS,
    TICKS,
    VERSION_COLUMN,
    Dataset,
    get_history_datasets,
)
from tradelake.functions.numbers import floor_div, zero_if_null
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframe, Timeframes
from tradelake.functions.times import SECOND, TimeLike, epoch_micros
from tradelake.operators import scans
from tradelake.operators.dedup import keep_latest
from tradelake.operators.gaps import rate_gap_report
from tradelake.operators.normalize import to_storage_format
from tradelake.operators.orders import preview_closes
from tradelake.operators.quotes import market_state
from tradelake.operators.receipts import execution_receipts
from tradelake.operators.selection import Symbols, filter_by_criteria, filter_symbols
from tradelake.operators.snapshots import latest_runs, open_positions
from tradelake.operators.validation import report_invalid_rows
from tradelake.session import run_concurrently
from tradelake.sources.feed import Feed
from tradelake.sources.files import (
    FORMATS,
    get_sidecar_path,
    export,
    serialize_nested_columns,
)
from tradelake.sources.paths import PathName
from tradelake.sources.store import Store

# A range partition holds its share of the rows plus those of one more timestamp, and is sorted twice.
# At this ratio it still fits in the memory needed for one input split.
_RANGES_PER_SPLIT = 4

_CLOSE_RECEIPT_COLUMNS = (
    "ingest_seq",
    "login",
    "status",
    "symbol",
    "order_side",
    "requested_volume",
    "request_price",
    "position_id",
    "order_filling",
    "request",
)


def export_rates(
    feed: Feed,
    path: PathName,
    timeframe: Timeframe,
    start: TimeLike,
    end: TimeLike,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Export the bars of one timeframe, given by name or code, from ``start`` to ``end``."""
    bars = scans.rates_range(
        feed.read(RATES), feed.timeframes().resolve(timeframe), start, end, symbols
    )
    return export(
        _sort_by_time(bars, RATES).select(*RATES.key, *BAR_VALUE_COLUMNS), path
    )


def export_ticks(
    feed: Feed,
    path: PathName,
    start: TimeLike,
    end: TimeLike,
    tick_flags: int | str = "ALL",
    symbols: Symbols | None = None,
) -> DataFrame:
    """Export the ticks from ``start`` to ``end`` that match any of ``tick_flags``."""
    ticks = scans.ticks_range(feed.read(TICKS), start, end, tick_flags, symbols)
    return export(
        _sort_by_time(ticks, TICKS).select(*TICKS.key, *TICK_VALUE_COLUMNS), path
    )


def export_orders(
    feed: Feed,
    path: PathName,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    symbols: Symbols | None = None,
    group: str | None = None,
    tickets: Sequence[int] | None = None,
    position_id: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Export the historical orders that match all given filters, with timestamps in UTC."""
    orders = filter_by_criteria(
        _read_history(feed, HISTORY_ORDERS, start, end),
        symbols,
        group,
        tickets,
        position_id,
    )
    return export(
        to_storage_format(_sort_by_time(orders, HISTORY_ORDERS)), path, file_format
    )


def export_deals(
    feed: Feed,
    path: PathName,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    symbols: Symbols | None = None,
    group: str | None = None,
    tickets: Sequence[int] | None = None,
    position_id: int | None = None,
    file_format: str | None = None,
) -> DataFrame:
    """Export the deals that match all given filters."""
    deals = filter_by_criteria(
        _read_history(feed, HISTORY_DEALS, start, end),
        symbols,
        group,
        tickets,
        position_id,
    )
    return export(_sort_by_time(deals, HISTORY_DEALS), path, file_format)


def export_history(
    feed: Feed,
    output_dir: PathName,
    datasets: Iterable[str] = DEFAULT_HISTORY_DATASETS,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Export each full dataset, deduplicated and sorted by time, to ``<output_dir>/<dataset>.<file_format>``.

    Nothing is written unless every dataset has its required columns. The output can itself be read as a feed.
    """
    require_choice("format", file_format, FORMATS)
    source_dfs = {
        dataset: feed.read_checked(dataset)
        for dataset in get_history_datasets(datasets)
    }

    def export_dataset(dataset: Dataset) -> tuple[str, DataFrame]:
        df = _deduplicate_and_sort(source_dfs[dataset], dataset)
        return dataset.name, export(df, f"{output_dir}/{dataset.name}.{file_format}")

    return dict(run_concurrently(feed.spark, export_dataset, source_dfs))


def _deduplicate_and_sort(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest version of each row, sorted by time.

    All versions of a bar or tick share a timestamp, so one range shuffle on time covers both deduplication and
    sorting. A correction can change the timestamp of an order or deal, so those are shuffled by key first. Rows in
    skewed minutes are too, so that once deduplicated they can be spread across partitions by ingest sequence.
    """
    num_partitions = (
        _RANGES_PER_SPLIT * df.rdd.getNumPartitions()
        if dataset in (RATES, TICKS)
        else 0
    )
    if (
        not num_partitions
        or (skewed_minutes := _find_skewed_minutes(df, dataset, num_partitions)) is None
    ):
        return _sort_by_time(keep_latest(df, dataset.key), dataset)
    salt_columns = ["_turn"] if skewed_minutes else []
    if skewed_minutes:
        is_skewed = _minute(dataset).isin(skewed_minutes)
        deduped_skewed_df = keep_latest(df.filter(is_skewed), dataset.key).withColumn(
            "_turn", col(VERSION_COLUMN)
        )
        df = df.filter(~is_skewed).unionByName(
            deduped_skewed_df, allowMissingColumns=True
        )
    partitioned_df = df.repartitionByRange(
        num_partitions, *_time_sort_columns(dataset, *salt_columns)
    )
    return _sort_by_time(
        keep_latest(partitioned_df, [*salt_columns, "time", *dataset.key]),
        dataset,
        *salt_columns,
    ).drop("_turn")


def _find_skewed_minutes(
    df: DataFrame, dataset: Dataset, num_partitions: int
) -> list[int] | None:
    """Return the minutes with more rows than an average partition, or ``None`` to shuffle all rows by key first.

    Shuffling by key is required if any tick's ``time`` differs from its ``time_msc`` truncated to seconds, as its
    versions could land in different partitions. It is also used if most rows are duplicates, because map-side
    aggregation reduces them before the shuffle.
    """
    has_time_mismatch = lit(False)
    metrics = Observation()
    if dataset == TICKS:
        has_time_mismatch = ~epoch_micros("time").eqNullSafe(
            try_multiply(floor_div("time_msc", 1_000), lit(SECOND))
        )
    keys_df = df.select(*dataset.key, has_time_mismatch.alias("astray")).observe(
        metrics,
        F.count("*").alias("rows"),
        count_if("astray").alias("astray"),
        approx_count_distinct(xxhash64(*dataset.key)).alias("keys"),
    )
    top_minutes = (
        keys_df.groupBy(_minute(dataset))
        .count()
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    if (
        not top_minutes
        or metrics.get["astray"]
        or metrics.get["rows"] > 2 * metrics.get["keys"]
    ):
        return None
    rows_per_partition = metrics.get["rows"] / num_partitions
    return [minute for minute, count in top_minutes if count > rows_per_partition]


def _minute(dataset: Dataset) -> Column:
    """Return the epoch minute of a bar's or tick's key timestamp, or 0 if it is null."""
    epoch_time, units_per_minute = (
        (col("time_msc"), 60_000)
        if dataset == TICKS
        else (epoch_micros("time"), 60 * SECOND)
    )
    return zero_if_null(floor_div(epoch_time, units_per_minute))


def _sort_by_time(df: DataFrame, dataset: Dataset, *tiebreakers: str) -> DataFrame:
    """Sort by time with nulls last, then by ``tiebreakers`` and ingest sequence."""
    return df.orderBy(*_time_sort_columns(dataset, *tiebreakers, VERSION_COLUMN))


def _time_sort_columns(dataset: Dataset, *tiebreakers: str) -> list[Column]:
    subsecond_columns = ["time_msc"] if dataset == TICKS else []
    return [
        asc_nulls_last(column)
        for column in (dataset.time_column, *subsecond_columns, *tiebreakers)
    ]


def _read_history(
    feed: Feed, dataset: Dataset, start: TimeLike | None, end: TimeLike | None
) -> DataFrame:
    if (start is None) != (end is None):
        raise ValueError("give both a start and an end, or neither")
    return (
        feed.current(dataset)
        if start is None
        else scans.scan_range(feed.read(dataset), dataset, start, end)
    )


def export_table(
    store: Store,
    table: str,
    path: PathName,
    start: TimeLike,
    end: TimeLike,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Export a stored table's rows from ``start`` to ``end``."""
    return export(
        filter_symbols(store.table(table).read_between(start, end), symbols), path
    )


def export_account_summary(feed: Feed, path: PathName) -> DataFrame:
    """Export each account's current run as one flat row, with its account and terminal records as JSON strings."""
    summary = latest_runs(feed.read(SNAPSHOT_RUNS)).select(
        "login", "run_id", "observed_at", "account", "terminal"
    )
    renamed_df = summary.withColumnsRenamed(
        {"account": "account_json", "terminal": "terminal_json"}
    )
    return export(serialize_nested_columns(renamed_df), path)


def export_gaps(
    rates: DataFrame,
    path: PathName,
    timeframes: Timeframes = STANDARD_TIMEFRAMES,
    series_names: Sequence[str] | None = None,
    interval_seconds: int | None = None,
    min_gap: int = 1,
) -> DataFrame:
    """Export a gap report for ``rates``, listing series with an unknown interval in a ``<name>.skipped`` sidecar."""
    gaps, skipped_series = rate_gap_report(
        rates, timeframes, series_names, interval_seconds, min_gap
    )
    report_invalid_rows(
        skipped_series,
        "series that need an explicit interval",
        path=get_sidecar_path(path, "skipped"),
    )
    return export(gaps, path)


def export_stored_gaps(
    store: Store,
    path: PathName,
    series_names: Sequence[str] | None = None,
    interval_seconds: int | None = None,
    min_gap: int = 1,
) -> DataFrame:
    """Export a gap report for the stored bars without modifying the store."""
    rates = store.table(RATES.name).read()
    return export_gaps(
        rates, path, STANDARD_TIMEFRAMES, series_names, interval_seconds, min_gap
    )


def export_close_preview(
    feed: Feed,
    path: PathName,
    symbols: Symbols | None = None,
    group: str | None = None,
    tickets: Sequence[int] | None = None,
    magic: int | None = None,
    filling_mode: str | None = None,
    deviation: int | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Export dry-run receipts for closing the selected open positions, each with its request as a JSON string."""
    positions = open_positions(feed.read(POSITION_SNAPSHOTS), feed.read(SNAPSHOT_RUNS))
    market = market_state(
        *(
            filter_by_criteria(feed.read(dataset), symbols, group)
            for dataset in (TICKS, SYMBOLS)
        )
    )
    receipts = preview_closes(
        positions,
        market,
        symbols,
        group,
        tickets,
        magic,
        filling_mode,
        deviation,
        comment,
    )
    return export(receipts.select(*_CLOSE_RECEIPT_COLUMNS), path)


def export_receipts(feed: Feed, path: PathName) -> DataFrame:
    """Export one execution receipt per order request, with the request and response as JSON strings."""
    return export(execution_receipts(feed.current(ORDER_REQUESTS)), path)
