"""Streaming job that tracks missing bars and closes gaps when late bars fill them.

Instead of individual bars, the table stores one row per contiguous segment of a series, from ``first`` to ``last``
in epoch microseconds, along with the gap that follows it. New bars are merged into overlapping or adjacent
segments, so the cost of a batch depends on its own size rather than on the full history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tradelake.datasets import SERIES_KEYS
from tradelake.functions.numbers import false_if_null
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES, Timeframes
from tradelake.functions.times import epoch_micros
from tradelake.operators.gaps import (
    GAP_COLUMNS,
    cell_timeline,
    gap_between,
    aggregate_time_cells,
)
from tradelake.operators.joins import lookup
from tradelake.sources.store import Store
from tradelake.streaming.runner import start_stream

RATE_GAPS = "rate_gaps"

_SEGMENT_KEY = (*SERIES_KEYS, "first")


def start_rate_gaps(
    rates: DataFrame,
    store: Store,
    known: Timeframes = STANDARD_TIMEFRAMES,
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain ``rate_gaps``, which ``read_current_gaps`` reads. Series with an unknown interval are ignored."""
    bars = rates.select(*SERIES_KEYS, "time")
    return start_stream(
        bars,
        store,
        RATE_GAPS,
        partial(_process_batch, store, known.seconds()),
        interval_seconds,
    )


def read_current_gaps(store: Store) -> DataFrame:
    """Return the gaps as of the last processed batch."""
    return (
        store.table(RATE_GAPS)
        .read()
        .filter(isnotnull("resumed"))
        .select(*SERIES_KEYS, *GAP_COLUMNS)
    )


def _process_batch(store: Store, interval: Column, batch: DataFrame) -> None:
    table = store.table(RATE_GAPS)
    segments = aggregate_time_cells(batch, SERIES_KEYS, interval)
    affected_df = None
    if (existing_df := table.read_if_exists()) is not None:
        earliest = batch.groupBy(*SERIES_KEYS).agg(
            epoch_micros(F.min("time")).alias("earliest")
        )
        affected_df = lookup(
            existing_df,
            earliest,
            SERIES_KEYS,
            "left_semi",
            ~false_if_null(col("resumed") < col("earliest")),
        )
        segments = segments.unionByName(affected_df.select(*_SEGMENT_KEY, "last"))
    table.upsert(_merge_segments(segments, interval), _SEGMENT_KEY, delete=affected_df)


def _merge_segments(segments: DataFrame, interval: Column) -> DataFrame:
    """Merge overlapping or adjacent segments and compute the gap after each merged segment."""
    is_contiguous = false_if_null(
        gap_between(col("reach"), col("first"), interval)["missing_intervals"] < 1
    )
    labelled_df = (
        cell_timeline(segments, SERIES_KEYS, interval)
        .preceding_max("reach", col("last"))
        .with_columns(start=when(~is_contiguous, col("first")))
        .preceding_max("earlier_start", col("start"))
        .rows
    )
    # A row that starts a new segment also provides the previous segment's ``resumed`` time.
    start = col("start")
    previous_start = col("earlier_start")
    null = lit(None)
    current_bounds = struct(
        coalesce(start, previous_start).alias("first"), "last", null.alias("resumed")
    )
    previous_bounds = struct(
        previous_start.alias("first"), null.alias("last"), start.alias("resumed")
    )
    bounds_df = labelled_df.select(
        *SERIES_KEYS, inline(array(current_bounds, previous_bounds))
    ).filter(isnotnull("first"))
    merged_df = bounds_df.groupBy(*_SEGMENT_KEY).agg(
        F.max("last").alias("last"), F.max("resumed").alias("resumed")
    )
    return merged_df.withColumns(gap_between(col("last"), col("resumed"), interval))
