"""Streaming jobs that monitor server clocks from incoming polls.

A late poll changes the predecessor of neighbouring polls, and therefore their validation results. Both streams
persist the polls in a table so they can re-evaluate only the attempts affected by each batch.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tradelake.datasets import CLOCK_POLLS
from tradelake.functions.times import epoch_seconds
from tradelake.operators.clock import ATTEMPT_KEY, revalidate_offsets
from tradelake.operators.clock_cache import (
    STATE_KEY,
    CachePolicy,
    compute_cache_states,
    aggregate_evidence_by_second,
    normalize_with_cache,
)
from tradelake.operators.dedup import keep_latest
from tradelake.operators.joins import semi_join_keys, lookup
from tradelake.sources.store import Store, Table
from tradelake.staging import cached
from tradelake.streaming.runner import start_stream

CLOCK_CHECKS = "clock_checks"
CLOCK_CACHE = "clock_cache"
UTC_TICKS = "utc_ticks"


def start_clock_revalidation(
    polls: DataFrame, store: Store, interval_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``clock_checks`` with each calibrated attempt's offset and the first poll that invalidated it."""
    return start_stream(
        polls, store, CLOCK_CHECKS, partial(_revalidate_batch, store), interval_seconds
    )


def start_clock_cache(
    polls: DataFrame,
    store: Store,
    policy: CachePolicy = CachePolicy(),
    interval_seconds: float | None = None,
) -> StreamingQuery:
    """Maintain ``utc_ticks`` with every live tick converted to UTC using its server's cached offset.

    The ``clock_cache`` table holds the cache state history. A late poll rolls its server back to the state just
    before that poll. Ticks from that point on are normalised again, and only changed rows are written.
    """
    return start_stream(
        polls,
        store,
        CLOCK_CACHE,
        partial(_update_clock_cache, store, policy),
        interval_seconds,
    )


def _revalidate_batch(store: Store, batch: DataFrame) -> None:
    all_polls = _append_and_read_polls(store.table(f"{CLOCK_CHECKS}_polls"), batch)
    attempts = batch.select(*ATTEMPT_KEY).distinct()
    with cached(_get_attempt_polls(attempts, all_polls)) as polls:
        store.table(CLOCK_CHECKS).upsert(
            revalidate_offsets(polls), ATTEMPT_KEY, delete=attempts
        )


def _update_clock_cache(store: Store, policy: CachePolicy, batch: DataFrame) -> None:
    poll_log = store.table(f"{CLOCK_CACHE}_polls")
    history = store.table(CLOCK_CACHE)
    all_polls = _append_and_read_polls(poll_log, batch).withColumn(
        "second", epoch_seconds("host_time")
    )
    with cached(
        batch.groupBy("server").agg(
            epoch_seconds(F.min("host_time")).alias("rewind_to")
        )
    ) as replay_starts:
        earliest = replay_starts.agg(F.min("rewind_to")).first()[0] or 0
        time_range = datetime.fromtimestamp(earliest, UTC), datetime.max

        def filter_to_replay_range(df: DataFrame) -> DataFrame:
            return lookup(
                df,
                replay_starts,
                "server",
                "left_semi",
                col("second") >= col("rewind_to"),
            )

        def read_states_since(second: int) -> DataFrame:
            return history.read().filter(col("second") >= second)

        initial_states = None
        if history.exists():
            lookback_states = read_states_since(earliest - policy.memory_seconds)
            prior_states = lookup(
                lookback_states,
                replay_starts,
                "server",
                "left_semi",
                col("second") < col("rewind_to"),
            )
            initial_states = keep_latest(prior_states, ["server"], ["second"])
        replay_polls = filter_to_replay_range(
            poll_log.read_between(*time_range).withColumn(
                "second", epoch_seconds("host_time")
            )
        )
        with cached(
            _get_attempt_polls(replay_polls.select(*ATTEMPT_KEY).distinct(), all_polls)
        ) as polls:
            with cached(
                filter_to_replay_range(aggregate_evidence_by_second(polls))
            ) as evidence:
                states = compute_cache_states(evidence, policy, initial_states)
                history.upsert(
                    (
                        _get_changed_rows(states, read_states_since(earliest))
                        if history.exists()
                        else states
                    ),
                    STATE_KEY,
                )
            ticks = normalize_with_cache(
                filter_to_replay_range(polls), read_states_since(earliest)
            )
            table = store.table(UTC_TICKS)
            table.upsert(
                (
                    _get_changed_rows(ticks, table.read_between(*time_range))
                    if table.exists()
                    else ticks
                ),
                CLOCK_POLLS.key,
            )


def _get_changed_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return lookup(df, existing_df, df.columns, "left_anti")


def _append_and_read_polls(table: Table, batch: DataFrame) -> DataFrame:
    """Append a batch to the polls table and return all stored polls, which may include duplicates across batches."""
    table.write(keep_latest(batch, CLOCK_POLLS.key), "append")
    return table.read()


def _get_attempt_polls(attempts: DataFrame, all_polls: DataFrame) -> DataFrame:
    return keep_latest(semi_join_keys(all_polls, attempts), CLOCK_POLLS.key)
