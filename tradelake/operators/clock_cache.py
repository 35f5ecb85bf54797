"""Per-server clock offset cache with expiry, periodic rechecks and recalibration after invalidation.

Each cache state depends on the previous one, which a window function cannot express. Spark therefore
scores the polls and aggregates them to one evidence row per server and second. Only that smaller
series, whose size depends on elapsed time rather than traffic, is processed sequentially.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    row_number,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tradelake.arguments import require_positive
from tradelake.functions.numbers import floor_div
from tradelake.functions.times import SECOND, epoch_seconds
from tradelake.operators import clock
from tradelake.operators.joins import lookup

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_KEY = ("server", "second")

_STATUSES_WITH_OFFSET = ("calibrated", "doubted")


@dataclass(frozen=True)
class CachePolicy:
    """Offset TTL, recheck interval, calibration retry delay and minimum number of agreeing samples."""

    max_age_seconds: int = 6 * 3_600
    recheck_seconds: int = 300
    retry_seconds: int = 30
    min_agreeing: int = 2

    @property
    def memory_seconds(self) -> int:
        """Inactivity timeout: after this long without a poll, a server's state can be discarded."""
        return max(self.max_age_seconds, 2 * self.recheck_seconds, self.retry_seconds)


class _CacheState(NamedTuple):
    """Cache state for one server. ``offset`` is applied only while the status is ``calibrated``.

    A ``doubted`` offset is pending a recheck, and one with ``insufficient_agreement`` needs more samples.
    The ``empty``, ``expired``, ``refuted`` and ``offset_disagreement`` statuses have no offset.
    """

    cache_status: str = "empty"
    offset: int | None = None
    agreeing: int = 0
    since: int | None = None
    checked_at: int | None = None


_STATE_ARROW_SCHEMA = pa.schema(
    {
        "server": pa.string(),
        "second": pa.int64(),
        "cache_status": pa.string(),
        "offset": pa.int64(),
        "agreeing": pa.int64(),
        "since": pa.int64(),
        "checked_at": pa.int64(),
    }
)


def aggregate_evidence_by_second(polls: DataFrame) -> DataFrame:
    """Aggregate distinct polls into offset evidence per server and second of host time.

    ``samples`` counts the accepted ticks, whose offsets range from ``lowest`` to ``highest``. Offsets outside
    ``tolerated_from`` to ``tolerated_to`` are refuted; both bounds are null if no poll was fresh. Offsets below
    ``future_below`` would give a tick a future timestamp.
    """
    lead_seconds = try_subtract("time", col("second") + clock.MAX_FUTURE_SKEW // SECOND)
    scored = clock.with_tolerance_bounds(clock.score_polls(polls)).withColumn(
        "second", floor_div("host", SECOND)
    )
    return scored.groupBy(*STATE_KEY).agg(
        count_distinct("symbol", when(isnotnull("offset_seconds"), col("epoch"))).alias(
            "samples"
        ),
        F.min("offset_seconds").alias("lowest"),
        F.max("offset_seconds").alias("highest"),
        F.max("tolerated_from").alias("tolerated_from"),
        F.min("tolerated_to").alias("tolerated_to"),
        F.max(lead_seconds).alias("future_below"),
    )


def compute_cache_states(
    evidence: DataFrame,
    policy: CachePolicy = CachePolicy(),
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Compute each server's cache state after every second of ``evidence``.

    ``resume_from`` may hold one initial state per server, as returned by a previous call. ``evidence`` is read twice.
    """
    require_positive(**vars(policy))
    clock.validate_min_agreeing(policy.min_agreeing)
    if resume_from is not None:
        evidence = evidence.unionByName(resume_from, allowMissingColumns=True)
    ordered = (
        _sessionize(evidence, policy)
        .repartition("server", "spell")
        .sortWithinPartitions(*STATE_KEY)
    )
    return ordered.mapInArrow(
        partial(_run_state_machine, policy=policy),
        from_arrow_schema(_STATE_ARROW_SCHEMA),
    )


def _sessionize(evidence: DataFrame, policy: CachePolicy) -> DataFrame:
    """Add a per-server session ID, ``spell``. State resets between sessions, so they can be processed in parallel."""
    bucketed = evidence.withColumn("period", floor_div("second", policy.memory_seconds))
    session_id = col("period") - row_number().over(
        Window.partitionBy("server").orderBy("period")
    )
    return lookup(
        bucketed,
        bucketed.select("server", "period").distinct().withColumn("spell", session_id),
        ["server", "period"],
    )


def normalize_with_cache(polls: DataFrame, states: DataFrame) -> DataFrame:
    """Normalize ``live`` polls to UTC using the offset cached for their server at poll time."""
    is_calibrated = col("cache_status") == "calibrated"
    offsets = states.select(
        *STATE_KEY,
        "cache_status",
        when(is_calibrated, col("offset")).alias("offset_seconds"),
        when(is_calibrated, col("since")).alias("calibrated_at"),
    )
    live_polls = polls.where(col("phase") == "live").withColumn(
        "second", epoch_seconds("host_time")
    )
    return clock.apply_offset(lookup(live_polls, offsets, STATE_KEY)).select(
        "poll_seq",
        "server",
        "symbol",
        "host_time",
        "bid",
        "ask",
        "last",
        "raw_time",
        "time_utc",
        "offset_seconds",
        "clock_status",
        "cache_status",
        "calibrated_at",
    )


def _run_state_machine(
    batches: Iterator[pa.RecordBatch], policy: CachePolicy
) -> Iterator[pa.RecordBatch]:
    """Apply state transitions to evidence sorted by server and second, one Arrow batch at a time."""
    server = None
    last_seen_at = 0
    state = _CacheState()
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            if (
                row["server"] != server
                or row["second"] - last_seen_at > policy.memory_seconds
            ):
                state = _CacheState()
            server = row["server"]
            last_seen_at = row["second"]
            if row.get("cache_status") is not None:
                state = _CacheState(*(row[field] for field in _CacheState._fields))
                continue
            if state.cache_status in _STATUSES_WITH_OFFSET:
                state = _recheck(state, row, policy)
            if state.cache_status not in _STATUSES_WITH_OFFSET:
                state = _calibrate(state, row, policy)
            output_rows.append(
                {"server": server, "second": last_seen_at, **state._asdict()}
            )
        yield pa.RecordBatch.from_pylist(output_rows, _STATE_ARROW_SCHEMA)


def _recheck(state: _CacheState, evidence: dict, policy: CachePolicy) -> _CacheState:
    """Revalidate the offset. If contradicted, suspend it immediately and invalidate it when its recheck is due.

    Recalibration therefore starts at most once per recheck interval, unless a future-dated tick forces it.
    """
    now = evidence["second"]
    if now - state.since >= policy.max_age_seconds:
        return _CacheState("expired")
    is_fresh = evidence["tolerated_from"] is not None
    is_contradicted = (
        is_fresh
        and not evidence["tolerated_from"] <= state.offset <= evidence["tolerated_to"]
    )
    has_future_tick = (
        evidence["future_below"] is not None and state.offset < evidence["future_below"]
    )
    is_due = has_future_tick or now - state.checked_at >= policy.recheck_seconds
    if is_contradicted or state.cache_status == "doubted":
        return (
            _CacheState("refuted") if is_due else state._replace(cache_status="doubted")
        )
    return state._replace(checked_at=now) if is_due and is_fresh else state


def _calibrate(state: _CacheState, evidence: dict, policy: CachePolicy) -> _CacheState:
    """Accumulate accepted ticks until enough agree. A disagreement discards all samples and starts a backoff."""
    now = evidence["second"]
    offset = evidence["lowest"]
    in_backoff = (
        state.cache_status == "offset_disagreement"
        and now - state.since < policy.retry_seconds
    )
    if in_backoff or not evidence["samples"]:
        return state
    is_accumulating = (
        state.offset is not None and now - state.since <= 2 * policy.recheck_seconds
    )
    if offset != evidence["highest"] or (is_accumulating and offset != state.offset):
        return _CacheState("offset_disagreement", since=now)
    agreeing_count = evidence["samples"] + (state.agreeing if is_accumulating else 0)
    status = (
        "calibrated"
        if agreeing_count >= policy.min_agreeing
        else "insufficient_agreement"
    )
    return _CacheState(status, offset, agreeing_count, since=now, checked_at=now)
