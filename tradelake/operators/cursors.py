"""Cursors and row filters for incremental loads.

A cursor is the latest stored timestamp (the high-water mark). Fetches are inclusive of the cursor, so
the bar that was still incomplete at the previous load is fetched again and replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from tradelake.datasets import BAR_VALUE_COLUMNS, VERSION_COLUMN
from tradelake.functions.times import (
    SECOND,
    TimeLike,
    as_timestamp,
    epoch_micros,
    utc_literal,
)
from tradelake.operators.deals import cash_events, is_account_event
from tradelake.operators.joins import lookup
from tradelake.operators.timeline import Timeline
from tradelake.operators.validation import missing_columns, require_columns
from tradelake.staging import materialize

_ARRIVALS_PER_SLICE = 100_000


def series_cursors(
    stored: DataFrame | None, requested: DataFrame, fallback: TimeLike
) -> DataFrame:
    """Add ``start_time`` and ``is_fallback`` to each row of ``requested``, whose columns form the series key.

    A stored table without a ``time`` column has no cursors, and one without a ``symbol`` column has one shared
    cursor. Stored bars must have their full key, or one timeframe's cursor would skip another's bars.
    """
    series_keys = requested.columns
    if stored is not None and "timeframe" in series_keys:
        require_columns(stored, [*series_keys, "time"], "the stored rates table")
    if stored is None or "time" not in stored.columns:
        max_times = requested.withColumn("_newest", lit(None).cast("timestamp_ntz"))
    elif missing_columns(stored, series_keys):
        max_times = requested.withColumn(
            "_newest", stored.agg(_max_time(stored)).scalar()
        )
    else:
        max_times = requested.join(
            stored.groupBy(*series_keys).agg(_max_time(stored)), series_keys, "left"
        )
    return _with_fallback_cursor(max_times, fallback)


def shared_cursor(stored: DataFrame, fallback: TimeLike) -> DataFrame:
    """Return a single cursor across all stored rows."""
    return _with_fallback_cursor(stored.agg(_max_time(stored)), fallback)


def account_event_cursor(deals: DataFrame, fallback: TimeLike) -> DataFrame:
    """Return the shared cursor for deposits and other account events, which are not tied to a symbol."""
    events = (
        cash_events(deals)
        if "type" in deals.columns
        else deals.filter(is_account_event(deals))
    )
    return shared_cursor(events, fallback)


def rows_from_cursors(
    rows: DataFrame,
    cursors: DataFrame,
    time_column: str = "time",
    events_from: TimeLike | None = None,
) -> DataFrame:
    """Return the rows at or after their series' cursor. Series without a cursor were not requested and are dropped.

    If ``events_from`` is given, account events use that start time instead, regardless of their symbol.
    """
    start_times = cursors.drop("is_fallback")
    series_keys = [column for column in start_times.columns if column != "start_time"]
    start_time = col("start_time")
    if events_from is not None:
        start_time = when(is_account_event(rows), utc_literal(events_from)).otherwise(
            start_time
        )
    if missing_columns(rows, series_keys):
        rows_with_cursor = rows.withColumn(
            "start_time", lit(None).cast("timestamp_ntz")
        )
    else:
        rows_with_cursor = lookup(rows, start_times, series_keys)
    event_time = as_timestamp(time_column, rows.schema[time_column].dataType)
    return rows_with_cursor.filter(event_time >= start_time).drop("start_time")


def summarize_late_arrivals(rates: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Count the bars and corrections that arrived after a newer bar, and report the maximum lag, per series.

    An incremental load that runs between the two arrivals advances its cursor past the late row and never loads
    it. Rows whose values are unchanged from the bar's previous version are not counted.
    """
    bars = rates.dropna(subset="time").select(
        *series_keys,
        VERSION_COLUMN,
        epoch_micros("time").alias("at"),
        *BAR_VALUE_COLUMNS,
    )
    values = struct(*BAR_VALUE_COLUMNS)
    versions = (
        Timeline.of(bars, [*series_keys, "at"], [VERSION_COLUMN], _ARRIVALS_PER_SLICE)
        .preceding("previous", values)
        .rows
    )
    changes = versions.filter(~values.eqNullSafe(col("previous")))
    changes = materialize(
        changes.select(
            *series_keys, VERSION_COLUMN, "at", isnull("previous").alias("is_new_bar")
        )
    )
    arrivals = Timeline.of(
        changes, series_keys, [VERSION_COLUMN], _ARRIVALS_PER_SLICE
    ).preceding_max("cursor", col("at"))
    is_late = col("cursor") > col("at")
    is_new_bar = col("is_new_bar")
    return arrivals.rows.groupBy(*series_keys).agg(
        count_if(is_new_bar).alias("bar_count"),
        count_if(is_late & is_new_bar).alias("late_bars"),
        count_if(is_late & ~is_new_bar).alias("late_corrections"),
        F.max(when(is_late, (col("cursor") - col("at")) / SECOND)).alias(
            "max_seconds_behind"
        ),
    )


def _max_time(stored: DataFrame) -> Column:
    if "time" not in stored.columns:
        return F.max(lit(None).cast("timestamp_ntz")).alias("_newest")
    return F.max(as_timestamp("time", stored.schema["time"].dataType)).alias("_newest")


def _with_fallback_cursor(max_times: DataFrame, fallback: TimeLike) -> DataFrame:
    cursor_columns = {
        "start_time": coalesce("_newest", utc_literal(fallback)),
        "is_fallback": isnull("_newest"),
    }
    return max_times.withColumns(cursor_columns).drop("_newest")
