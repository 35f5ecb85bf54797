"""Estimate a trade server's UTC offset from live ticks and the polling host's clock.

Servers timestamp ticks with their own wall clock. A tick's timestamp minus the host time at which it was read
equals the server's offset minus the tick's age. Only fresh polls, whose tick changed since the previous poll and
is therefore recent, are used as samples. All arithmetic is in integer microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    sort_array,
    struct,
    timestamp_add,
    try_multiply,
    try_subtract,
    when,
)

from tradelake.functions.numbers import floor_div, false_if_null, is_valid
from tradelake.functions.times import (
    HOUR,
    MILLISECOND,
    SECOND,
    epoch_micros,
    from_epoch,
    from_micros,
)
from tradelake.operators.joins import lookup
from tradelake.operators.timeline import Timeline
from tradelake.staging import materialize

ATTEMPT_KEY = ("server", "attempt_id")

# Time zone offsets are multiples of 30 minutes and at most 14 hours from UTC. Clocks may differ by up to 5 seconds,
# and a normalised tick may be up to 120 seconds ahead of the host.
OFFSET_STEP = 1_800 * SECOND
MAX_OFFSET = 14 * HOUR
CLOCK_TOLERANCE = 5 * SECOND
MAX_FUTURE_SKEW = 120 * SECOND


def score_polls(polls: DataFrame) -> DataFrame:
    """Add an offset estimate and its status to each poll. The input must be deduplicated.

    ``reason`` is null unless the poll is fresh, in which case it is ``calibrated`` (with ``offset_seconds`` set),
    ``unstable_offset`` or ``implausible_offset``. ``host``, ``epoch``, ``raw``, ``elapsed`` and
    ``previous_raw`` are in microseconds.
    """
    tick_micros = coalesce(
        when(col("time_msc") > 0, try_multiply("time_msc", lit(MILLISECOND))),
        when(col("time") > 0, try_multiply("time", lit(SECOND))),
    )
    is_fresh = (col("epoch") != col("previous.epoch")) & (
        is_valid("bid") | is_valid("ask") | is_valid("last")
    )
    rounded_offset = rint(col("raw") / OFFSET_STEP).cast("bigint") * OFFSET_STEP
    max_age = least("elapsed", lit(OFFSET_STEP // 2))
    reason = (
        when(~_is_consistent_with_offset(rounded_offset, max_age), "unstable_offset")
        .when(F.abs(rounded_offset) > MAX_OFFSET, "implausible_offset")
        .otherwise("calibrated")
    )
    timestamped = polls.withColumns(
        {"host": epoch_micros("host_time"), "epoch": tick_micros}
    )
    return (
        _symbol_timeline(timestamped)
        .preceding("previous", when(isnotnull("epoch"), struct("host", "epoch")))
        .with_columns(
            raw=col("epoch") - col("host"),
            elapsed=col("host") - col("previous.host"),
            previous_raw=col("previous.epoch") - col("previous.host"),
        )
        .with_columns(reason=when(is_fresh, reason))
        .with_columns(
            offset_seconds=when(
                col("reason") == "calibrated", (rounded_offset / SECOND).cast("bigint")
            )
        )
        .rows.drop("previous")
    )


def _symbol_timeline(polls: DataFrame) -> Timeline:
    return Timeline.of(
        polls, ["attempt_id", "server", "symbol"], ["host", "poll_seq"], HOUR
    )


def offset_samples(polls: DataFrame) -> DataFrame:
    """Return the fresh polls with their raw offset and calibration result."""
    fresh_polls = score_polls(polls).filter(isnotnull("reason"))
    seconds_columns = {
        "raw_offset_seconds": col("raw") / SECOND,
        "elapsed_seconds": col("elapsed") / SECOND,
    }
    return fresh_polls.withColumns(seconds_columns).select(
        "poll_seq", *ATTEMPT_KEY, "symbol", *seconds_columns, "reason", "offset_seconds"
    )


def calibrate(polls: DataFrame, min_agreeing: int = 2) -> DataFrame:
    """Return the offset that each attempt's ``calibrate`` polls agree on, or a ``status`` with the failure reason.

    ``last_sample`` holds the last scored poll for diagnostics.
    """
    validate_min_agreeing(min_agreeing)
    is_accepted = isnotnull("offset_seconds")
    reason = col("reason")
    min_offset = F.min("offset_seconds")
    max_offset = F.max("offset_seconds")
    sample_count = count_distinct("symbol", when(is_accepted, col("epoch")))
    status = (
        when(min_offset != max_offset, "offset_disagreement")
        .when(sample_count >= min_agreeing, "calibrated")
        .when(sample_count > 0, "insufficient_agreement")
        .when(bool_or(reason == "implausible_offset"), "implausible_offset")
        .when(bool_or(reason == "unstable_offset"), "unstable_offset")
        .when(count("epoch") > 0, "not_advancing")
        .otherwise("no_live_tick")
    )
    evidence_symbols = array_join(
        sort_array(collect_set(when(is_accepted, col("symbol")))), ","
    )
    sample = struct(
        "host_time",
        "poll_seq",
        "symbol",
        (col("raw") / SECOND).alias("raw_offset_seconds"),
        reason,
    )
    attempts = score_polls(polls.filter(col("phase") == "calibrate")).groupBy(
        *ATTEMPT_KEY
    )
    return attempts.agg(
        status.alias("status"),
        when(status == "calibrated", min_offset).alias("offset_seconds"),
        sample_count.alias("sample_count"),
        evidence_symbols.alias("evidence_symbols"),
        F.max(when(reason.isNotNull(), sample)).alias("last_sample"),
    )


def validate_min_agreeing(min_agreeing: int) -> None:
    if min_agreeing < 2:
        raise ValueError(
            "min_agreeing must be at least 2: a single delayed tick can mimic another offset"
        )


def offset_changes(calibrations: DataFrame) -> DataFrame:
    """Return calibrated attempts whose offset differs from the server's previous one, e.g. after a DST transition."""
    calibrated = calibrations.filter(col("status") == "calibrated")
    timestamped = calibrated.select(
        *ATTEMPT_KEY,
        "offset_seconds",
        epoch_micros("last_sample.host_time").alias("host"),
    )
    timeline = Timeline.of(
        materialize(timestamped), ["server"], ["host", "attempt_id"], HOUR
    )
    with_previous = timeline.preceding("previous_offset", col("offset_seconds")).rows
    changes = with_previous.filter(col("offset_seconds") != col("previous_offset"))
    return changes.select(
        *ATTEMPT_KEY,
        from_micros("host").alias("noticed_at"),
        "previous_offset",
        "offset_seconds",
    )


def normalize_ticks(polls: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return the ``live`` polls, with tick times converted to UTC where the poll's attempt is calibrated."""
    offsets = calibrations.select(*ATTEMPT_KEY, "offset_seconds")
    return apply_offset(
        lookup(polls.filter(col("phase") == "live"), offsets, ATTEMPT_KEY)
    )


def apply_offset(polls: DataFrame) -> DataFrame:
    """Add ``raw_time``, ``time_utc`` and ``clock_status`` to polls that have an ``offset_seconds`` column.

    A tick too far in the future means the offset is stale, so its ``time_utc`` is null rather than incorrect.
    """
    shifted = polls.withColumn(
        "time_utc", from_epoch(try_subtract("time", "offset_seconds"))
    )
    is_plausible = col("time_utc") <= timestamp_add(
        "MICROSECOND", lit(MAX_FUTURE_SKEW), "host_time"
    )
    return shifted.withColumns(
        {
            "raw_time": col("time"),
            "time_utc": when(is_plausible, col("time_utc")),
            "offset_seconds": when(is_plausible, col("offset_seconds")),
            "clock_status": when(is_plausible, "calibrated").otherwise("uncalibrated"),
        }
    )


def with_tolerance_bounds(scored_polls: DataFrame) -> DataFrame:
    """Add ``tolerated_from`` and ``tolerated_to``. A fresh poll invalidates any cached offset outside this range.

    A tick can only be late, and by less than one offset step, so it is consistent with at most two offsets: the one
    at which it is on time, and the next higher one. If it contradicts both, the range is empty.
    """
    with_previous = (
        _symbol_timeline(materialize(scored_polls))
        .preceding("shown", struct("phase", "offset_seconds"))
        .rows
    )
    step_seconds = OFFSET_STEP // SECOND
    on_time_offset = (
        -floor_div(CLOCK_TOLERANCE - col("raw"), OFFSET_STEP) * step_seconds
    )
    lower = col("_on_time")
    upper = col("_on_time") + step_seconds
    bounds = {
        "tolerated_from": when(_contradicts_offset(lower), upper).otherwise(lower),
        "tolerated_to": when(_contradicts_offset(upper), lower).otherwise(upper),
    }
    with_bounds = with_previous.withColumn(
        "_on_time", when(isnotnull("reason"), on_time_offset)
    ).withColumns(bounds)
    return with_bounds.drop("_on_time", "shown")


def revalidate_offsets(polls: DataFrame) -> DataFrame:
    """Return each calibrated attempt's ``cached_offset`` and the first live poll that invalidates it, if any."""
    calibrated = calibrate(polls).filter(col("status") == "calibrated")
    offsets = calibrated.select(
        *ATTEMPT_KEY, col("offset_seconds").alias("cached_offset")
    )
    live_polls = with_tolerance_bounds(score_polls(polls)).filter(
        (col("phase") == "live") & isnotnull("reason")
    )
    tolerance_ranges = live_polls.groupBy(
        *ATTEMPT_KEY, "tolerated_from", "tolerated_to"
    ).agg(F.min(struct("host_time", "poll_seq")).alias("first_poll"))
    is_out_of_range = ~col("cached_offset").between(
        col("tolerated_from"), col("tolerated_to")
    )
    first_violation = F.min(when(is_out_of_range, col("first_poll")))
    attempts = offsets.join(tolerance_ranges, list(ATTEMPT_KEY), "left").groupBy(
        *offsets.columns
    )
    return attempts.agg(
        first_violation["poll_seq"].alias("refuted_poll_seq"),
        first_violation["host_time"].alias("refuted_at"),
    )


def _contradicts_offset(cached_seconds: Column) -> Column:
    """Return whether a fresh poll contradicts a cached offset.

    A late tick looks like a lower offset. The delay is tolerated if the time since the previous poll plus the age
    of that poll's tick can explain it, unless it reaches a full offset step or the same offset appears twice in a row.
    """
    cached_micros = cached_seconds * SECOND
    previous_age = greatest(cached_micros - col("previous_raw"), lit(0))
    max_age = least(col("elapsed") + previous_age, lit(OFFSET_STEP - CLOCK_TOLERANCE))
    is_mismatch = ~col("offset_seconds").eqNullSafe(cached_seconds)
    is_repeated = false_if_null(
        (col("shown.phase") == "live")
        & (col("shown.offset_seconds") == col("offset_seconds"))
    )
    return is_mismatch & (
        is_repeated | ~_is_consistent_with_offset(cached_micros, max_age)
    )


def _is_consistent_with_offset(offset: Column, max_age: Column) -> Column:
    """Return whether the poll's raw offset is consistent with ``offset`` for a tick no older than ``max_age``."""
    return col("raw").between(
        offset - max_age - CLOCK_TOLERANCE, offset + CLOCK_TOLERANCE
    )
