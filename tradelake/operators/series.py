"""Operators for bar series. Each series is keyed by ``(symbol, timeframe)``; one DataFrame holds all series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from tradelake.arguments import require_non_negative, require_positive
from tradelake.datasets import RATES, SERIES_KEYS, VERSION_COLUMN
from tradelake.errors import MissingDataError
from tradelake.functions.numbers import zero_if_null, finite_positive_or_null
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframe, Timeframes
from tradelake.operators.dedup import keep_latest
from tradelake.operators.joins import lookup
from tradelake.operators.quotes import with_metadata_as_of
from tradelake.operators.ranking import top_n_per_key
from tradelake.operators.selection import Symbols, filter_series, series_table
from tradelake.operators.validation import OperatorResult, report_invalid_rows
from tradelake.staging import materialize


def closed_bars(rates: DataFrame) -> DataFrame:
    """Return all bars except the latest in each series, which may still be forming."""
    latest_times = rates.groupBy(*SERIES_KEYS).agg(F.max("time").alias("_newest"))
    closed = lookup(
        rates,
        materialize(latest_times),
        SERIES_KEYS,
        "left_semi",
        col("time") < col("_newest"),
    )
    return keep_latest(closed, RATES.key)


def select_account_per_series(rates: DataFrame) -> DataFrame:
    """Keep only the rows from the highest ``login`` in each series, to avoid mixing prices across brokers."""
    source_accounts = rates.groupBy(*SERIES_KEYS).agg(F.max("login").alias("login"))
    return lookup(
        rates, materialize(source_accounts), [*SERIES_KEYS, "login"], "left_semi"
    )


def latest_closed_bars(
    rates: DataFrame,
    count: int,
    start_position: int = 0,
    known: Timeframes = STANDARD_TIMEFRAMES,
    strict: bool = False,
) -> OperatorResult:
    """Return the latest ``count`` closed bars per series, along with the series that have none.

    ``bar_number`` is 1-based, oldest first. Position 0 is the forming bar, so start positions 0 and 1 are
    equivalent. If several accounts fetched a series, only bars from the highest ``login`` are used.
    If ``strict`` is set, a series without a closed bar raises an error.
    """
    require_positive(count=count)
    require_non_negative(start_position=start_position)
    offset = max(start_position, 1)
    if "login" in rates.columns:
        ranked = top_n_per_key(rates, SERIES_KEYS, ["login", "time"], offset + count)
        source_login = F.max("login").over(Window.partitionBy(*SERIES_KEYS))
        ranked = (
            ranked.withColumn("_supplier", source_login)
            .filter("login <=> _supplier")
            .drop("_supplier")
        )
    else:
        ranked = top_n_per_key(rates, SERIES_KEYS, ["time"], offset + count)
    ranked = materialize(ranked)
    bar_counts = ranked.groupBy(*SERIES_KEYS).agg(F.max("rank").alias("bars"))
    short_series = bar_counts.filter(col("bars") <= offset).select(*SERIES_KEYS)
    if strict:
        report_invalid_rows(short_series, "series without a closed bar", strict)
    closed = _number_oldest_first(ranked.filter(col("rank") > offset))
    return OperatorResult(
        closed.withColumn("granularity", known.granularity()), short_series
    )


def load_series(
    rates: DataFrame,
    symbols: Symbols,
    timeframes: Sequence[Timeframe],
    count: int,
    known: Timeframes = STANDARD_TIMEFRAMES,
    strict: bool = False,
) -> DataFrame:
    """Return the latest ``count`` bars for each requested symbol and timeframe.

    ``bar_number`` is 1-based, oldest first. A missing series produces one placeholder row with
    ``bar_number`` 0, or raises an error if ``strict`` is set.
    """
    codes = known.resolve_all(timeframes)
    trimmed_symbols = (
        []
        if isinstance(symbols, DataFrame | str)
        else [symbol.strip() for symbol in symbols]
    )
    if len(codes) < len(timeframes) or len(set(trimmed_symbols)) < len(trimmed_symbols):
        raise ValueError("a series is requested more than once")
    requested = series_table(rates.sparkSession, symbols, codes)
    stored = filter_series(rates, symbols, codes)
    bars = _number_oldest_first(top_n_per_key(stored, SERIES_KEYS, ["time"], count))
    if strict:
        missing = requested.join(
            stored.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "left_anti"
        )
        report_invalid_rows(missing, "series not stored", strict)
    joined = requested.join(bars, list(SERIES_KEYS), "left")
    return joined.withColumns(
        {"granularity": known.granularity(), "bar_number": zero_if_null("bar_number")}
    )


def _number_oldest_first(ranked: DataFrame) -> DataFrame:
    """Add a chronological ``bar_number`` to the small set of bars per series returned by ``top_n_per_key``."""
    row_number = F.row_number().over(Window.partitionBy(*SERIES_KEYS).orderBy("time"))
    return ranked.withColumn("bar_number", row_number).drop("rank")


def series_names(
    rates: DataFrame, known: Timeframes = STANDARD_TIMEFRAMES
) -> DataFrame:
    """List each series with its granularity, bar duration and managed name."""
    return _with_series_metadata(rates.select(*SERIES_KEYS).distinct(), known)


def series_catalog(
    rates: DataFrame, known: Timeframes = STANDARD_TIMEFRAMES
) -> DataFrame:
    """Return the ``series_names`` columns plus the bar count and first and last timestamps of each series."""
    bars = rates.select("time", *SERIES_KEYS).distinct()
    series_stats = bars.groupBy(*SERIES_KEYS).agg(
        F.count("time").alias("bar_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return _with_series_metadata(series_stats, known)


def build_series_filters(catalog: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Map each series in ``names`` to a predicate that selects its bars. Every name must be in ``catalog``."""
    matches = (
        catalog.filter(col("series_name").isin(list(names)))
        .select("series_name", *SERIES_KEYS)
        .collect()
    )
    if missing := sorted(set(names) - {row.series_name for row in matches}):
        raise MissingDataError(f"series not stored: {', '.join(missing)}")
    return {
        name: (col("symbol") == symbol) & (col("timeframe") == code)
        for name, symbol, code in matches
    }


def resolve_series(
    catalog: DataFrame,
    symbols: Symbols,
    timeframes: Sequence[Timeframe],
    known: Timeframes = STANDARD_TIMEFRAMES,
    require_existing: bool = False,
) -> DataFrame:
    """Return the ``series_name`` and an ``exists`` flag for each requested symbol and timeframe.

    A missing series follows the naming convention of the same symbol's stored series.
    """
    requested = series_table(
        catalog.sparkSession, symbols, known.resolve_all(timeframes)
    )
    stored = catalog.select(*SERIES_KEYS, lit(True).alias("exists"))
    counts = catalog.groupBy("symbol").agg(F.count("*").alias("timeframe_count"))
    joined = (
        requested.join(stored, list(SERIES_KEYS), "left")
        .join(counts, "symbol", "left")
        .fillna({"exists": False})
    )
    if require_existing:
        report_invalid_rows(
            joined.filter(~col("exists")).select(*SERIES_KEYS),
            "series not stored",
            strict=True,
        )
    return joined.select(
        *SERIES_KEYS, _series_name(known).alias("series_name"), "exists"
    )


def _with_series_metadata(series: DataFrame, known: Timeframes) -> DataFrame:
    series_with_counts = series.withColumn(
        "timeframe_count", F.count("*").over(Window.partitionBy("symbol"))
    )
    return series_with_counts.select(
        *SERIES_KEYS,
        known.granularity().alias("granularity"),
        known.seconds().alias("granularity_seconds"),
        "timeframe_count",
        _series_name(known).alias("series_name"),
        *[column for column in series.columns if column not in SERIES_KEYS],
    )


def _series_name(known: Timeframes) -> Column:
    """Build the name: ``rate_EURUSD__1`` if the symbol has one timeframe, ``rate_EURUSD__M1_1`` if it has several."""
    granularity = when(col("timeframe_count") > 1, known.granularity())
    suffix = concat_ws("_", granularity, col("timeframe").cast("string"))
    return concat(lit("rate_"), "symbol", lit("__"), suffix)


def relative_spreads(rates: DataFrame, symbol_metadata: DataFrame) -> DataFrame:
    """Return each bar's ``spread``, the ``point`` size as of that bar, and the spread as a fraction of the close.

    Spreads are stored in points, and a symbol's point size changes when the broker changes its price precision.
    """
    versions = with_metadata_as_of(
        rates.select(*RATES.key, VERSION_COLUMN, "spread", "close"),
        symbol_metadata,
        ["point"],
    )
    point = finite_positive_or_null("point")
    relative_spread = col("spread") * point / finite_positive_or_null("close")
    bars = keep_latest(versions, RATES.key)
    return bars.select(
        *RATES.key,
        "spread",
        point.alias("point"),
        relative_spread.alias("relative_spread"),
    )
