"""Query bars, ticks and deals by time range, row count or recency.

Every scan takes raw rows, including superseded versions, and returns only the latest version of each record.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lit, timestamp_add

from tradelake.arguments import require_non_negative, require_positive
from tradelake.datasets import (
    HISTORY_DEALS,
    RATES,
    SERIES_KEYS,
    TICKS,
    VERSION_COLUMN,
    Dataset,
)
from tradelake.errors import MissingDataError
from tradelake.functions.times import (
    SECOND,
    TimeLike,
    as_timestamp,
    to_utc,
    utc_literal,
    utc_or_now,
)
from tradelake.functions.trading import has_tick_flags
from tradelake.operators.dedup import (
    keep_latest,
    keep_last_of_keys,
    keep_last_selected,
    keep_latest_where,
)
from tradelake.operators.joins import lookup
from tradelake.operators.quotes import latest_ticks
from tradelake.operators.ranking import last_n_rows, number_rows, top_n_per_key
from tradelake.operators.selection import (
    Symbols,
    filter_series,
    filter_symbols,
    time_between,
)
from tradelake.operators.validation import require_price_series
from tradelake.staging import materialize


def scan_range(
    df: DataFrame,
    dataset: Dataset,
    start: TimeLike,
    end: TimeLike,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return the dataset's rows between ``start`` and ``end``, inclusive.

    Filters on key columns run before deduplication. All other filters run after it, because a
    correction may change whether a row matches.
    """
    in_range = time_between(df, dataset.time_column, start, end)
    pre_dedup_symbols, post_dedup_symbols = (
        (symbols, None) if "symbol" in dataset.key else (None, symbols)
    )
    df = filter_symbols(df, pre_dedup_symbols)
    if dataset.time_column in dataset.key:
        return filter_symbols(
            keep_last_of_keys(
                df, dataset.key, lambda versions: versions.filter(in_range)
            ),
            post_dedup_symbols,
        )
    return filter_symbols(
        keep_latest_where(df, dataset.key, in_range), post_dedup_symbols
    )


def rates_range(
    rates: DataFrame,
    timeframe: int,
    start: TimeLike,
    end: TimeLike,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return the bars of one timeframe between ``start`` and ``end``, inclusive."""
    return scan_range(
        rates.filter(col("timeframe") == timeframe), RATES, start, end, symbols
    )


def ticks_range(
    ticks: DataFrame,
    start: TimeLike,
    end: TimeLike,
    flags: int | str = "ALL",
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return the ticks between ``start`` and ``end``, inclusive, that match any of ``flags``."""
    matches_flags = has_tick_flags(flags)
    return scan_range(ticks, TICKS, start, end, symbols).filter(matches_flags)


def rates_from(
    rates: DataFrame,
    start: TimeLike,
    count: int,
    symbols: Symbols | None = None,
    timeframes: Sequence[int] | None = None,
) -> DataFrame:
    """Return the first ``count`` bars per series at or after ``start``, with a 1-based ``bar_number``."""
    filtered = filter_series(rates, symbols, timeframes).filter(
        col("time") >= utc_literal(start)
    )
    return top_n_per_key(
        filtered, SERIES_KEYS, ["time"], count, newest=False
    ).withColumnRenamed("rank", "bar_number")


def latest_rates(
    rates: DataFrame,
    count: int,
    start_position: int = 0,
    symbols: Symbols | None = None,
    timeframes: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest ``count`` bars per series, offset by ``start_position``; ``bar_position`` 0 is the newest."""
    require_positive(count=count)
    require_non_negative(start_position=start_position)
    ranked = top_n_per_key(
        filter_series(rates, symbols, timeframes),
        SERIES_KEYS,
        ["time"],
        start_position + count,
    )
    indexed = ranked.withColumn("bar_position", col("rank") - 1).drop("rank")
    return indexed.filter(col("bar_position") >= start_position)


def ticks_from(
    ticks: DataFrame,
    start: TimeLike,
    count: int,
    flags: int | str = "ALL",
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return the first ``count`` ticks per symbol at or after ``start`` that match any of ``flags``.

    A correction may clear a tick's flags, so ticks are deduplicated first, but only within the time range of each
    symbol's earliest matches. Symbols left with too few matches get a second pass over all their later ticks.
    """
    require_positive(count=count)
    ticks, candidate_limit = filter_symbols(ticks, symbols), count + count // 4 + 1
    is_match = (col("time") >= utc_literal(start)) & has_tick_flags(flags)
    candidates = top_n_per_key(
        ticks.filter(is_match).select(*TICKS.key),
        ["symbol"],
        ["time_msc"],
        candidate_limit,
        newest=False,
    )
    range_aggs = F.min("time_msc").alias("_from"), F.max("time_msc").alias("_to")
    ranges = materialize(
        candidates.groupBy("symbol").agg(
            *range_aggs, (F.max("rank") == candidate_limit).alias("_has_more")
        )
    )

    def get_latest_matches(bounds: DataFrame, condition: Column) -> DataFrame:
        return keep_latest(
            lookup(ticks, bounds, "symbol", "left_semi", condition), TICKS.key
        ).filter(is_match)

    first_pass = materialize(
        get_latest_matches(ranges, col("time_msc").between(col("_from"), col("_to")))
    )
    complete_symbols = (
        first_pass.groupBy("symbol").count().filter(col("count") >= count)
    )
    incomplete_symbols = materialize(
        lookup(ranges.filter("_has_more"), complete_symbols, "symbol", "left_anti")
    )
    second_pass = _top_ticks(
        get_latest_matches(incomplete_symbols, col("time_msc") > col("_to")),
        count,
        newest=False,
    )
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("time_msc"))
    return (
        first_pass.unionByName(second_pass)
        .withColumn("_place", row_number)
        .filter(col("_place") <= count)
        .drop("_place")
    )


def recent_ticks(
    ticks: DataFrame,
    seconds: float,
    count: int = 10_000,
    end: TimeLike | None = None,
    flags: int | str = "ALL",
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return the latest ``count`` ticks per symbol in the ``seconds`` up to ``end``; a count of 0 means no limit.

    If ``end`` is omitted, the window ends at each symbol's latest tick, so ticks are returned even when
    the market is closed.
    """
    require_positive(seconds=seconds)
    ticks = filter_symbols(ticks, symbols)
    if end is None:
        window_ticks = _trailing_window_per_symbol(ticks, seconds).filter(
            has_tick_flags(flags)
        )
    else:
        window_ticks = ticks_range(
            ticks, to_utc(end) - timedelta(seconds=seconds), end, flags
        )
    return _top_ticks(window_ticks, count, newest=True) if count > 0 else window_ticks


def _top_ticks(deduped_ticks: DataFrame, count: int, newest: bool) -> DataFrame:
    return top_n_per_key(
        deduped_ticks, ["symbol"], ["time_msc"], count, newest, has_versions=False
    ).drop("rank")


def _trailing_window_per_symbol(ticks: DataFrame, seconds: float) -> DataFrame:
    start = timestamp_add("MICROSECOND", lit(-round(seconds * SECOND)), "time")
    windows = materialize(
        latest_ticks(ticks).select(
            "symbol", start.alias("_start"), col("time").alias("_end")
        )
    )
    in_window = col("time").between(col("_start"), col("_end"))
    return keep_last_selected(
        ticks,
        TICKS.key,
        lambda df: lookup(df, windows, "symbol", "left_semi", in_window),
    )


def recent_deals(
    deals: DataFrame,
    hours: float | None = None,
    seconds: float | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Return the deals in the last ``hours`` or ``seconds`` up to ``end``, which defaults to now."""
    if (hours is None) == (seconds is None):
        raise ValueError("give exactly one of hours and seconds")
    lookback = {"hours": hours} if seconds is None else {"seconds": seconds}
    require_positive(**lookback)
    end = utc_or_now(end)
    return scan_range(deals, HISTORY_DEALS, end - timedelta(**lookback), end)


def get_latest_prices(
    df: DataFrame, count: int | None = None, strict: bool = False
) -> DataFrame:
    """Return the latest ``count`` rows (default: all) of an entire bar or quote table, without deduplicating.

    ``row_position`` is 1-based, oldest first. The time column may use any encoding; unparseable values
    sort as the oldest, or raise an error if ``strict`` is set.
    """
    if count is not None:
        require_positive(count=count)
    require_price_series(df, strict)
    if df.isEmpty():
        raise MissingDataError("the price table is empty")
    sort_columns = (
        ["time", VERSION_COLUMN] if VERSION_COLUMN in df.columns else ["time"]
    )
    normalized = df.withColumn("time", as_timestamp("time", df.schema["time"].dataType))
    if count is None:
        return number_rows(
            normalized, [asc(column) for column in sort_columns], "row_position"
        )
    return last_n_rows(normalized, sort_columns, count, "row_position").orderBy(
        "row_position"
    )
