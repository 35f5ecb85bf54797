"""Reports on bars and ticks: recent data, series, spreads and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelake.datasets import (
    RATES,
    SERIES_KEYS,
    SYMBOL_METADATA_COLUMNS,
    SYMBOLS,
    TICKS,
)
from tradelake.functions.timeframes import Timeframe
from tradelake.functions.times import TimeLike
from tradelake.operators import gaps, quotes, scans, series
from tradelake.operators.selection import (
    Symbols,
    filter_by_criteria,
    filter_series,
    filter_symbols,
)
from tradelake.operators.validation import report_invalid_rows
from tradelake.plans.defaults import BAR_COLUMNS, SYMBOL_GROUP, TICK_COLUMNS
from tradelake.sources.feed import Feed
from tradelake.sources.paths import PathName
from tradelake.sources.stored_feed import Source, open_source


def _read_filtered_rates(
    feed: Feed, symbols: Symbols | None, timeframes: Sequence[Timeframe] | None
) -> DataFrame:
    timeframe_codes = (
        None if timeframes is None else feed.timeframes().resolve_all(timeframes)
    )
    return filter_series(feed.read(RATES), symbols, timeframe_codes)


def rates_from_date(
    spark: SparkSession,
    source: Source,
    start: TimeLike = "2025-03-06",
    count: int = 100,
    symbols: Symbols | None = None,
    timeframes: Sequence[Timeframe] | None = None,
) -> DataFrame:
    """Return the first ``count`` bars of each series at or after ``start``."""
    rates = _read_filtered_rates(open_source(spark, source), symbols, timeframes)
    return scans.rates_from(rates, start, count).select(*BAR_COLUMNS, "bar_number")


def latest_rates(
    spark: SparkSession,
    source: Source,
    count: int = 20,
    start_position: int = 5,
    symbols: Symbols | None = None,
    timeframes: Sequence[Timeframe] | None = None,
) -> DataFrame:
    """Return the latest ``count`` bars of each series, skipping the ``start_position`` most recent bars."""
    rates = _read_filtered_rates(open_source(spark, source), symbols, timeframes)
    return scans.latest_rates(rates, count, start_position).select(
        *BAR_COLUMNS, "bar_position"
    )


def closed_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Return all bars except the latest, in-progress bar of each series."""
    return series.closed_bars(open_source(spark, source).read(RATES)).select(
        *BAR_COLUMNS
    )


def latest_rates_across_accounts(
    spark: SparkSession, source: Source, count: int = 100
) -> DataFrame:
    """Return the latest bars of each series, including the in-progress bar, using one account per series."""
    selected_rates = series.select_account_per_series(
        open_source(spark, source).read(RATES)
    )
    return scans.latest_rates(selected_rates, count).select(
        *BAR_COLUMNS, "login", "bar_position"
    )


def collect_closed_rates_across_accounts(
    spark: SparkSession,
    source: Source,
    count: int = 100,
    symbols: Symbols | None = None,
    timeframes: Sequence[Timeframe] | None = None,
    strict: bool = False,
    skipped_path: PathName | None = None,
) -> DataFrame:
    """Return the latest closed bars, using one account per series. Series with no closed bar are reported separately."""
    feed = open_source(spark, source)
    rates = _read_filtered_rates(feed, symbols, timeframes)
    bars, skipped_series = series.latest_closed_bars(
        rates, count, known=feed.timeframes()
    )
    report_invalid_rows(
        skipped_series, "series without a closed bar", strict, skipped_path
    )
    return bars.select(*BAR_COLUMNS, "granularity", "login", "bar_number")


def load_rate_series(
    spark: SparkSession,
    source: Source,
    timeframes: Sequence[Timeframe] = ("M1", "h1", "16408"),
    count: int = 50,
) -> DataFrame:
    """Return the latest bars of each listed symbol in ``timeframes``, with a placeholder row for each missing series."""
    feed = open_source(spark, source)
    bars = series.load_series(
        feed.read(RATES), feed.listed_symbols(), timeframes, count, feed.timeframes()
    )
    return bars.select(
        *SERIES_KEYS,
        "granularity",
        "bar_number",
        "time",
        "open",
        "high",
        "low",
        "close",
    )


def series_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each bar series with its name, interval and time range."""
    feed = open_source(spark, source)
    return series.series_catalog(feed.read(RATES), feed.timeframes())


def series_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last closed bar, gap counts and latest quote for each series."""
    feed = open_source(spark, source)
    return gaps.series_overview(
        feed.read(RATES), feed.latest_quotes(), feed.timeframes()
    )


def resolve_series_names(
    spark: SparkSession,
    source: Source,
    timeframes: Sequence[Timeframe] = ("M1", "H1"),
    strict: bool = False,
) -> DataFrame:
    """Resolve the series name of each listed symbol in ``timeframes`` and flag whether the series has bars."""
    feed = open_source(spark, source)
    known_timeframes = feed.timeframes()
    catalog = series.series_names(feed.read(RATES), known_timeframes)
    return series.resolve_series(
        catalog,
        feed.listed_symbols(),
        timeframes,
        known_timeframes,
        require_existing=strict,
    )


def symbols_in_group(
    spark: SparkSession, source: Source, group: str = SYMBOL_GROUP
) -> DataFrame:
    """Return the latest metadata and quote for each symbol in a group."""
    feed = open_source(spark, source)
    market_state = quotes.market_state(
        filter_by_criteria(feed.read(TICKS), group=group),
        filter_by_criteria(feed.read(SYMBOLS), group=group),
    )
    return market_state.select("symbol", "bid", "ask", *SYMBOL_METADATA_COLUMNS)


def relative_bar_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each bar's spread as a fraction of its close price."""
    feed = open_source(spark, source)
    return series.relative_spreads(feed.read(RATES), feed.read(SYMBOLS))


def ticks_from_date(
    spark: SparkSession,
    source: Source,
    start: TimeLike = "2025-03-06",
    count: int = 500,
    tick_flags: int | str = "INFO",
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return the first ``count`` ticks per symbol at or after ``start`` (quote ticks by default)."""
    return scans.ticks_from(
        open_source(spark, source).read(TICKS), start, count, tick_flags, symbols
    ).select(*TICK_COLUMNS)


def recent_ticks(
    spark: SparkSession,
    source: Source,
    seconds: float = 86_400,
    count: int = 10_000,
    end: TimeLike | None = None,
    tick_flags: int | str = "ALL",
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return each symbol's latest ticks in a lookback window, by default the 24 hours ending at its own last tick."""
    ticks = open_source(spark, source).read(TICKS)
    return scans.recent_ticks(ticks, seconds, count, end, tick_flags, symbols).select(
        *TICK_COLUMNS
    )


def newest_ticks_overall(
    spark: SparkSession, source: Source, count: int = 1_000
) -> DataFrame:
    """Return the latest ``count`` ticks across all symbols, numbered in ascending time order."""
    latest_ticks = scans.get_latest_prices(
        open_source(spark, source).read(TICKS), count
    )
    return latest_ticks.select(
        "ingest_seq", "row_position", "symbol", "time", "bid", "ask"
    )


def latest_spread_ratio(
    spark: SparkSession, source: Source, symbols: Symbols | None = None
) -> DataFrame:
    """Return the latest quote and relative spread for each symbol."""
    return filter_symbols(open_source(spark, source).latest_quotes(), symbols)


def spread_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute relative spread quantiles for each symbol."""
    return quotes.spread_quantiles(open_source(spark, source).current(TICKS))


def tick_feed_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report invalid quote counts, maximum ingestion delay and time since the last tick for each symbol."""
    return quotes.feed_health(open_source(spark, source).read(TICKS))


def tick_gap_report(
    spark: SparkSession, source: Source, interval_seconds: int = 60, min_gap: int = 5
) -> DataFrame:
    """Find gaps in each symbol's tick feed."""
    return gaps.find_gaps(
        open_source(spark, source).read(TICKS), interval_seconds, min_gap
    ).drop("resumed_at")


def gap_tick_evidence(spark: SparkSession, source: Source) -> DataFrame:
    """Count the ticks in each bar gap to distinguish missing data from market closures."""
    feed = open_source(spark, source)
    bar_gaps = gaps.find_gaps(feed.read(RATES), feed.timeframes().seconds())
    gap_ranges = bar_gaps.select(
        *SERIES_KEYS, "gap_start", "resumed_at", "missing_intervals"
    )
    return gaps.with_tick_counts(gap_ranges, feed.read(TICKS))


def rebuild_missing_bars(
    spark: SparkSession, source: Source, timeframe: Timeframe = "M1"
) -> DataFrame:
    """Rebuild the missing bars of one timeframe from the ticks in its gaps."""
    feed = open_source(spark, source)
    return gaps.rebuild_missing_bars(
        feed.read(RATES), feed.read(TICKS), timeframe, feed.timeframes()
    )
