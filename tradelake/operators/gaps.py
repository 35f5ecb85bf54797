"""Detect, report and backfill gaps in time series."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_multiply,
    when,
)

from tradelake.arguments import require_positive
from tradelake.datasets import SERIES_KEYS, TICKS
from tradelake.functions.numbers import floor_div, false_if_null, is_valid, zero_if_null
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframe, Timeframes
from tradelake.functions.times import (
    HOUR,
    MILLISECOND,
    SECOND,
    as_timestamp,
    epoch_micros,
    from_micros,
)
from tradelake.operators.dedup import keep_latest
from tradelake.operators.joins import lookup
from tradelake.operators.ranking import top_n_per_key
from tradelake.operators.series import (
    build_series_filters,
    series_catalog,
    series_names,
)
from tradelake.operators.timeline import Timeline
from tradelake.operators.validation import OperatorResult, require_price_series
from tradelake.staging import materialize

GAP_COLUMNS = ("gap_start", "gap_end", "missing_intervals")

# Each series has one row per cell (time bucket), which bounds the size of a timeline slice.
_CELLS_PER_SLICE = 16_384
_MILLISECONDS_PER_TICK_CELL = 600_000
_INTERVALS_PER_JOIN_CELL = 128

# A week has at most 10,080 distinct one-minute bars, regardless of duplicate deliveries.
_WEEK = 7 * 24 * HOUR


def find_gaps(
    rows: DataFrame,
    interval_seconds: int | Column,
    min_gap: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Return one row per pair of consecutive timestamps with at least ``min_gap`` missing intervals between them.

    Works on any bar or quote table, using whichever of ``symbol`` and ``timeframe`` exist as the series key.
    The interval is a constant or a column derived from those keys; a null interval skips the series.
    ``gap_start`` and ``gap_end`` are the first and last missing timestamps, so the end may precede the start
    for rows not aligned to the interval. ``resumed_at`` is the timestamp of the first row after the gap. Rows
    without a parseable time are skipped, or raise an error if ``strict`` is set.
    """
    require_price_series(rows, strict)
    require_positive(min_gap=min_gap)
    if not isinstance(interval_seconds, Column):
        require_positive(interval_seconds=interval_seconds)
    series_keys = [column for column in SERIES_KEYS if column in rows.columns]
    interval = lit(interval_seconds).cast("bigint")
    is_one_bar_per_cell = (
        "timeframe" in series_keys
        and isinstance(interval_seconds, Column)
        and min_gap == 1
    )
    cells = aggregate_time_cells(
        rows, series_keys, interval * min_gap, as_runs=is_one_bar_per_cell
    )
    lagged = (
        cell_timeline(cells, series_keys, interval * min_gap)
        .preceding("before", col("last"))
        .rows
    )
    gap_columns = gap_between(col("before"), col("first"), interval)
    gaps = lagged.filter(gap_columns["missing_intervals"] >= min_gap).withColumns(
        gap_columns
    )
    return gaps.select(
        *series_keys, *GAP_COLUMNS, from_micros("first").alias("resumed_at")
    )


def aggregate_time_cells(
    rows: DataFrame,
    series_keys: Sequence[str],
    cell_seconds: Column,
    as_runs: bool = False,
) -> DataFrame:
    """Return the ``first`` and ``last`` timestamp, in epoch microseconds, per cell (fixed-width time bucket).

    A cell cannot contain a gap wider than itself, so each series can be reduced to one row per cell
    before the shuffle, regardless of row density or duplicates.

    This does not reduce series with one bar per cell. With ``as_runs``, timestamps at most one cell width
    apart are merged into runs, reducing a series to one row per week plus one per gap.
    """
    time_micros = epoch_micros(as_timestamp("time", rows.schema["time"].dataType))
    timestamps = rows.filter(cell_seconds.isNotNull()).select(
        *series_keys, time_micros.alias("at")
    )
    if as_runs:
        return _contiguous_runs(timestamps, series_keys, cell_seconds * SECOND)
    cells = timestamps.groupBy(
        floor_div("at", cell_seconds * SECOND).alias("cell"), *series_keys
    )
    return cells.agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("cell")


def _contiguous_runs(
    timestamps: DataFrame, series_keys: Sequence[str], step: Column
) -> DataFrame:
    """Return the ``first`` and ``last`` timestamp of each run of ``at`` values at most ``step`` apart, per week."""

    def run_boundaries(direction: int) -> Column:
        return F.filter(
            "times",
            lambda ts, index: ~false_if_null(
                F.abs(get("times", index + direction) - ts) <= col("step")
            ),
        )

    weekly_times = timestamps.groupBy(floor_div("at", _WEEK), *series_keys).agg(
        sort_array(collect_set("at")).alias("times")
    )
    runs = arrays_zip(run_boundaries(-1), run_boundaries(1))
    return weekly_times.withColumn("step", step).select(
        *series_keys, inline(runs).alias("first", "last")
    )


def cell_timeline(
    cells: DataFrame, series_keys: Sequence[str], cell_seconds: Column
) -> Timeline:
    """Build a per-series timeline from the output of ``aggregate_time_cells``, ordered by time."""
    return Timeline.of(
        cells, series_keys, ["first"], cell_seconds * SECOND * _CELLS_PER_SLICE
    )


def gap_between(
    prev_micros: Column, next_micros: Column, interval_seconds: Column
) -> dict[str, Column]:
    """Build the gap columns for two consecutive timestamps given in epoch microseconds."""
    return {
        "gap_start": from_micros(prev_micros + interval_seconds * SECOND),
        "gap_end": from_micros(next_micros - interval_seconds * SECOND),
        "missing_intervals": floor_div(
            floor_div(next_micros - prev_micros, SECOND) - 1, interval_seconds
        ),
    }


def rate_gap_report(
    rates: DataFrame,
    timeframes: Timeframes = STANDARD_TIMEFRAMES,
    names: Sequence[str] | None = None,
    interval_seconds: int | None = None,
    min_gap: int = 1,
) -> OperatorResult:
    """Report the gaps in all series, or only those in ``names``, along with any series whose interval is unknown.

    Each series is checked at its own bar interval unless ``interval_seconds`` overrides it.
    """
    catalog = materialize(series_names(rates, timeframes))
    if interval_seconds is not None:
        catalog = catalog.withColumn(
            "granularity_seconds", lit(interval_seconds).cast("bigint")
        )
    if names is not None:
        is_selected = reduce(
            or_, build_series_filters(catalog, names).values(), lit(False)
        )
        rates = rates.filter(is_selected)
        catalog = catalog.filter(is_selected)
    gaps = find_gaps(
        rates,
        timeframes.seconds() if interval_seconds is None else interval_seconds,
        min_gap,
    )
    report = lookup(gaps, catalog, SERIES_KEYS)
    return OperatorResult(
        report.select(
            "series_name",
            *SERIES_KEYS,
            "granularity",
            "granularity_seconds",
            *GAP_COLUMNS,
        ),
        catalog.filter(isnull("granularity_seconds")).select("series_name"),
    )


def with_tick_counts(gaps: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add ``tick_count``: the symbol's distinct ticks from ``gap_start`` (inclusive) to ``resumed_at`` (exclusive).

    Ticks inside a gap indicate lost bars; no ticks indicate that the market was closed. The count is the
    difference between running totals at the two gap boundaries. Ticks are bucketed into ten-minute cells before
    the shuffle and the running total is computed over cells, so individual ticks matter only in boundary cells.
    """

    def build_boundary(time_column: str, sign: int) -> Column:
        first_millisecond = -floor_div(-epoch_micros(time_column), MILLISECOND)
        return struct(
            first_millisecond.alias("at"),
            lit(sign).alias("sign"),
            struct(*gaps.columns).alias("gap"),
        )

    def with_later_tick_count(boundary: Column) -> Column:
        return boundary.withField(
            "later",
            size(F.filter("moments", lambda tick_time: tick_time >= boundary["at"])),
        )

    boundaries = gaps.select(
        "symbol",
        explode(
            array(build_boundary("gap_start", -1), build_boundary("resumed_at", 1))
        ).alias("edge"),
    )
    combined = boundaries.unionByName(
        ticks.select(*TICKS.key), allowMissingColumns=True
    )
    cell = floor_div(
        coalesce("time_msc", "edge.at"), _MILLISECONDS_PER_TICK_CELL
    ).alias("cell")
    cells = combined.groupBy(cell, "symbol").agg(
        collect_set("time_msc").alias("moments"), collect_list("edge").alias("edges")
    )
    cell_counts = cells.withColumns(
        {"ticks": size("moments"), "edges": transform("edges", with_later_tick_count)}
    )
    timeline = Timeline.of(
        materialize(cell_counts.drop("moments")), ["symbol"], ["cell"], _CELLS_PER_SLICE
    )
    running_totals = timeline.running_sum("total", col("ticks")).rows.select(
        "total", inline("edges")
    )
    tick_count = F.sum(col("sign") * (col("total") - col("later"))).alias("tick_count")
    return running_totals.groupBy("gap").agg(tick_count).select("gap.*", "tick_count")


def join_time_ranges(
    rows: DataFrame,
    time_micros: Column,
    ranges: DataFrame,
    series_keys: Sequence[str],
    interval_seconds: Column,
) -> DataFrame:
    """Range join each row to the range of its series that contains ``time_micros``, adding the range's other columns.

    Ranges run from ``from_at`` to ``to_at``, in epoch microseconds. Like gaps, they must not overlap and must be at
    least about one interval long, so that each row is compared with only a few ranges in its time cell.
    """
    cell_width = interval_seconds * SECOND * _INTERVALS_PER_JOIN_CELL
    cells = explode(
        sequence(floor_div("from_at", cell_width), floor_div("to_at", cell_width))
    )
    bucketed_ranges = materialize(
        ranges.filter("from_at <= to_at").withColumn("_cell", cells)
    )
    bucketed_rows = rows.withColumn("_cell", floor_div(time_micros, cell_width))
    in_range = time_micros.between(col("from_at"), col("to_at"))
    return lookup(
        bucketed_rows, bucketed_ranges, [*series_keys, "_cell"], "inner", in_range
    ).drop("_cell", "from_at", "to_at")


def join_within_gaps(
    rows: DataFrame, time_micros: Column, gaps: DataFrame, interval_seconds: Column
) -> DataFrame:
    """Return the rows whose ``time_micros`` is strictly between the bars around a gap, adding its ``gap_start``."""
    start_micros = epoch_micros("gap_start") - interval_seconds * SECOND + 1
    end_micros = epoch_micros("resumed_at") - 1
    ranges = gaps.select(
        *SERIES_KEYS,
        "gap_start",
        start_micros.alias("from_at"),
        end_micros.alias("to_at"),
    )
    return join_time_ranges(rows, time_micros, ranges, SERIES_KEYS, interval_seconds)


def repair_progress(
    gaps: DataFrame, rates: DataFrame, interval_seconds: Column
) -> DataFrame:
    """Count the backfilled bars and remaining gaps in ``rates`` for each of the previously detected ``gaps``."""
    bars = rates.select(*SERIES_KEYS, epoch_micros("time").alias("at"), "tick_volume")
    end_micros = (epoch_micros("resumed_at") - 1).alias("at")
    remaining_gaps = find_gaps(rates, interval_seconds).select(
        *SERIES_KEYS, end_micros, "missing_intervals"
    )
    matched = join_within_gaps(
        bars.unionByName(remaining_gaps, allowMissingColumns=True),
        col("at"),
        gaps,
        interval_seconds,
    )
    aggregations = {
        "bars_added": count_if(isnull("missing_intervals")),
        "tick_volume_added": F.sum("tick_volume"),
        "gaps_left": count("missing_intervals"),
        "missing_left": F.sum("missing_intervals"),
    }
    gap_keys = [*SERIES_KEYS, "gap_start"]
    progress = matched.groupBy(gap_keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        gaps.select(*gap_keys, "missing_intervals")
        .join(progress, gap_keys, "left")
        .fillna(0, list(aggregations))
    )


def series_overview(
    rates: DataFrame, quotes: DataFrame, timeframes: Timeframes = STANDARD_TIMEFRAMES
) -> DataFrame:
    """Summarize each series: name, bar count, last closed bar, gap totals and its symbol's latest quote.

    Gap totals are null if the interval is unknown.
    """
    closed_bars = top_n_per_key(rates, SERIES_KEYS, ["time"], 2).filter("rank = 2")
    gaps = find_gaps(rates, timeframes.seconds()).groupBy(*SERIES_KEYS)
    gaps = gaps.agg(
        count("*").alias("gap_count"),
        F.sum("missing_intervals").alias("missing_intervals"),
    )
    last_closed = closed_bars.select(
        *SERIES_KEYS, col("time").alias("closed_time"), "close"
    )
    overview = lookup(series_catalog(rates, timeframes), last_closed, SERIES_KEYS)
    latest_quotes = quotes.select(
        "symbol", col("time_msc").alias("quote_time_msc"), "spread_ratio"
    )
    gap_totals = [
        when(isnotnull("granularity_seconds"), zero_if_null(name)).alias(name)
        for name in gaps.columns[2:]
    ]
    return lookup(lookup(overview, gaps, SERIES_KEYS), latest_quotes, "symbol").select(
        *SERIES_KEYS,
        "series_name",
        "bar_count",
        "closed_time",
        "close",
        *gap_totals,
        "quote_time_msc",
        "spread_ratio",
    )


def rebuild_missing_bars(
    rates: DataFrame,
    ticks: DataFrame,
    timeframe: Timeframe = "M1",
    timeframes: Timeframes = STANDARD_TIMEFRAMES,
) -> DataFrame:
    """Rebuild the ``timeframe`` bars that fall entirely within a gap, using ticks with a valid bid.

    Intervals without such a tick remain gaps. Bars longer than a day are unsupported, as they are not epoch-aligned.
    """
    timeframe_code = timeframes.resolve(timeframe)
    if (
        bar_seconds := timeframes.length(timeframe_code)
    ) is None or bar_seconds > 86_400:
        raise ValueError(
            f"bars of timeframe {timeframe} are longer than a day and cannot be rebuilt"
        )
    bar_micros = bar_seconds * SECOND
    start_micros = -floor_div(-epoch_micros("gap_start"), bar_micros) * bar_micros
    end_micros = floor_div(epoch_micros("resumed_at"), bar_micros) * bar_micros - 1
    gaps = find_gaps(rates.filter(col("timeframe") == timeframe_code), bar_seconds)
    ranges = gaps.select(
        "symbol", start_micros.alias("from_at"), end_micros.alias("to_at")
    )
    time_micros = try_multiply("time_msc", lit(MILLISECOND))
    gap_ticks = join_time_ranges(
        ticks, time_micros, ranges, ["symbol"], lit(bar_seconds).cast("bigint")
    )
    bar_start = from_micros(floor_div(time_micros, bar_micros) * bar_micros).alias(
        "time"
    )
    return (
        keep_latest(gap_ticks, TICKS.key)
        .filter(is_valid("bid"))
        .groupBy(
            "symbol", lit(timeframe_code).cast("bigint").alias("timeframe"), bar_start
        )
        .agg(
            min_by("bid", "time_msc").alias("open"),
            F.max("bid").alias("high"),
            F.min("bid").alias("low"),
            max_by("bid", "time_msc").alias("close"),
            count("*").alias("tick_volume"),
        )
    )
