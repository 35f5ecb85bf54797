"""Streaming output must match the batch result after every input file, in any arrival order and across restarts."""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import (
    BASE_EPOCH_SECONDS,
    NAN,
    NO_BROADCASTS,
    assert_same_rows,
    at,
    write_feed_file,
    count_scanned_rows,
    settings,
    collect_sorted_tuples,
    values,
)
from tradelake.datasets import (
    CLOCK_POLLS,
    HISTORY_DEALS,
    POSITION_SNAPSHOTS,
    RATES,
    SERIES_KEYS,
    SNAPSHOT_RUNS,
    TICKS,
)
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES
from tradelake.jobs.monitoring import UpdateLog
from tradelake.jobs.recording import count_rows_per_run
from tradelake.operators import clock_cache, quotes, snapshots
from tradelake.operators.clock import revalidate_offsets
from tradelake.operators.deals import reconstruct_positions
from tradelake.operators.gaps import GAP_COLUMNS, find_gaps
from tradelake.operators.joins import semi_join_keys
from tradelake.sources.store import Table
from tradelake.streaming import clock, gaps, gauges, history, positions
from tradelake.streaming.runner import await_all, start_stream

Result = Callable[[], DataFrame]


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture
def assert_keeps_up(feed, store, chance):
    def assert_parity(
        dataset,
        rows: list[dict],
        start_query: Callable,
        read_sink: Result,
        run_batch: Result,
    ) -> None:
        sequenced_rows = [{"ingest_seq": seq, **row} for seq, row in enumerate(rows)]
        chance.shuffle(sequenced_rows)
        for file_index in range(3):
            write_feed_file(feed, dataset, sequenced_rows[file_index::3])
            with settings(feed.spark, NO_BROADCASTS if file_index == 1 else {}):
                await_all([start_query(feed.stream(dataset), store)])
            assert_same_rows(
                read_sink().select(run_batch().columns).collect(), run_batch().collect()
            )
        assert not read_sink().isEmpty()

    return assert_parity


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes the n-th subsequent upsert fail, simulating a transient storage outage."""
    original_upsert = Table.upsert

    def inject_failure(call_number: int) -> None:
        failure_flags = iter([False] * (call_number - 1) + [True])

        def flaky_upsert(*args, **kwargs):
            if next(failure_flags, False):
                raise OSError("storage is gone")
            return original_upsert(*args, **kwargs)

        monkeypatch.setattr(Table, "upsert", flaky_upsert)

    return inject_failure


def random_deals(chance: random.Random) -> list[dict]:
    choices = {
        "ticket": range(40),
        "position_id": [None, *range(12)],
        "symbol": ["A", "A", None],
        "type": [0, 1, 1, 2, None],
        "entry": [0, 0, 1, 2, None],
        "volume": [0.5, 2.0, None],
        "price": [1.25, 3.0],
        "time": [at(), at(days=1), None],
    }
    return [
        {name: chance.choice(options) for name, options in choices.items()}
        for _ in range(120)
    ]


def random_bars(chance: random.Random) -> list[dict]:
    times = [
        at(seconds=chance.randrange(240) * 20, days=chance.choice([0, 0, 90]))
        for _ in range(600)
    ]
    return [
        {
            "symbol": chance.choice("AAB"),
            "timeframe": chance.choice([1, 1, 5, 45]),
            "time": t,
        }
        for t in times
    ]


def random_polls(chance: random.Random) -> list[dict]:
    rows = []
    for attempt in range(12):
        server = "Busy" if attempt % 11 else "Quiet"
        for second in [*range(6), *range(305, 4_000, 300)]:
            for symbol in "AB":
                host_seconds = attempt * 3_000 + second
                offset = (
                    7_200
                    if second < 6
                    else chance.choice(
                        [7_200] * 12 + [7_000, 5_400, 3_600, 7_300, None]
                    )
                )
                tick = {
                    "time": offset and BASE_EPOCH_SECONDS + host_seconds + offset,
                    "bid": 1.0,
                    "symbol": symbol,
                }
                poll = {
                    "poll_seq": len(rows),
                    "phase": "calibrate" if second < 6 else "live",
                    "attempt_id": attempt,
                }
                rows.append(
                    {
                        **poll,
                        **tick,
                        "server": server,
                        "host_time": at(seconds=host_seconds),
                    }
                )
    return rows + chance.sample(rows, 40)


@pytest.mark.parametrize(
    ("dataset", "rows"), [(HISTORY_DEALS, random_deals), (RATES, random_bars)]
)
def test_history_updates_match_batch(
    feed, store, chance, assert_keeps_up, dataset, rows
):
    def start_query(_stream_df, _store):
        return history.start_history_updates(feed, store, [dataset.name])[0]

    assert_keeps_up(
        dataset,
        rows(chance),
        start_query,
        store.table(dataset.name).read,
        lambda: feed.current(dataset),
    )


def test_snapshots_are_recorded_exactly_once_in_any_arrival_order(feed, store):
    def ingest_and_count_rows() -> list[tuple]:
        await_all(
            [history.start_snapshot_recording(feed, store, records=["positions"])]
        )
        return (
            collect_sorted_tuples(
                count_rows_per_run(store), "run_id", "status", "position_rows"
            )
            if store.read_all()
            else []
        )

    write_feed_file(feed, POSITION_SNAPSHOTS, [{"run_id": 1}, {"run_id": 3}])
    assert ingest_and_count_rows() == []
    write_feed_file(
        feed,
        SNAPSHOT_RUNS,
        [{"run_id": 1, "status": "ok"}, {"run_id": 2, "status": "error"}],
    )
    assert ingest_and_count_rows() == [(1, "ok", 1), (2, "error", 0)]
    write_feed_file(
        feed,
        POSITION_SNAPSHOTS,
        [{"run_id": 1}, {"run_id": 1}, {"run_id": 2}],
        first_seq=3,
    )
    assert ingest_and_count_rows() == [(1, "ok", 3), (2, "error", 1)]
    write_feed_file(feed, SNAPSHOT_RUNS, [{"run_id": 3, "status": "ok"}])
    assert ingest_and_count_rows() == [(1, "ok", 3), (2, "error", 1), (3, "ok", 1)]


def test_positions_match_batch_after_deal_corrections(
    feed, store, chance, assert_keeps_up
):
    def run_batch():
        return reconstruct_positions(feed.current(HISTORY_DEALS))

    read_sink = store.table(positions.POSITIONS).read
    assert_keeps_up(
        HISTORY_DEALS,
        random_deals(chance),
        positions.start_positions,
        read_sink,
        run_batch,
    )


def test_late_bars_shrink_split_and_close_gaps(feed, store, chance, assert_keeps_up):
    def run_batch():
        return find_gaps(feed.read(RATES), STANDARD_TIMEFRAMES.seconds()).select(
            *SERIES_KEYS, *GAP_COLUMNS
        )

    assert_keeps_up(
        RATES,
        random_bars(chance),
        gaps.start_rate_gaps,
        lambda: gaps.read_current_gaps(store),
        run_batch,
    )


def test_late_tick_does_not_overwrite_newer_quote(feed, store, chance, assert_keeps_up):
    def run_batch():
        latest_df = quotes.latest_ticks(feed.read(TICKS)).select(
            "symbol", "time_msc", "ingest_seq", "bid", "ask"
        )
        return quotes.with_spread(latest_df)

    choices = {
        "symbol": "ABC",
        "time_msc": range(9),
        "bid": [1.0, 1.5, NAN],
        "ask": [2.0],
    }
    ticks = [
        {name: chance.choice(options) for name, options in choices.items()}
        for _ in range(60)
    ]
    read_sink = store.table(gauges.LATEST_QUOTES).read
    assert_keeps_up(TICKS, ticks, gauges.start_latest_quotes, read_sink, run_batch)
    assert sum(values(read_sink(), "rows_seen")) == len(ticks)


def test_account_gauges_match_batch(feed, store, chance, assert_keeps_up):
    def run_batch():
        return snapshots.account_gauges(feed.read(SNAPSHOT_RUNS))

    choices = {
        "login": [1, 2, None],
        "status": ["ok", "error"],
        "terminal": [None, {}, {"connected": True}],
    }
    runs = [
        {name: chance.choice(options) for name, options in choices.items()}
        for _ in range(30)
    ]
    runs = [
        {**run, "run_id": n, "account": {"balance": n} if n % 3 else None}
        for n, run in enumerate(runs)
    ]
    assert_keeps_up(
        SNAPSHOT_RUNS,
        runs,
        gauges.start_account_gauges,
        store.table(gauges.ACCOUNT_GAUGES).read,
        run_batch,
    )


def test_clock_revalidation_matches_batch(feed, store, chance, assert_keeps_up):
    def run_batch():
        return revalidate_offsets(feed.current(CLOCK_POLLS))

    read_sink = store.table(clock.CLOCK_CHECKS).read
    assert_keeps_up(
        CLOCK_POLLS,
        random_polls(chance),
        clock.start_clock_revalidation,
        read_sink,
        run_batch,
    )


def normalize_ticks_in_batch(feed) -> DataFrame:
    polls_df = feed.current(CLOCK_POLLS)
    return clock_cache.normalize_with_cache(
        polls_df,
        clock_cache.compute_cache_states(
            clock_cache.aggregate_evidence_by_second(polls_df)
        ),
    )


def test_late_polls_trigger_clock_cache_recomputation(
    feed, store, chance, assert_keeps_up
):
    read_sink = store.table(clock.UTC_TICKS).read
    assert_keeps_up(
        CLOCK_POLLS,
        random_polls(chance),
        clock.start_clock_cache,
        read_sink,
        lambda: normalize_ticks_in_batch(feed),
    )


def test_clock_cache_updates_incrementally_for_in_order_and_late_polls(
    feed, store, chance
):
    def ingest_polls(polls: list[dict]) -> None:
        write_feed_file(feed, CLOCK_POLLS, polls)
        await_all([clock.start_clock_cache(feed.stream(CLOCK_POLLS), store)])

    polls = sorted(random_polls(chance), key=lambda poll: poll["poll_seq"])
    for start in range(0, len(polls), 170):
        ingest_polls(polls[start : start + 170])
    assert collect_sorted_tuples(
        store.table(clock.UTC_TICKS).read()
    ) == collect_sorted_tuples(normalize_ticks_in_batch(feed))
    ingest_polls([{**polls[60], "poll_seq": 9_999, "phase": "live", "symbol": "LATE"}])
    assert collect_sorted_tuples(
        store.table(clock.UTC_TICKS).read()
    ) == collect_sorted_tuples(normalize_ticks_in_batch(feed))
    assert values(
        feed.spark.read.parquet(f"{store.path}/{clock.UTC_TICKS}/_batch=4"), "poll_seq"
    ) == [9_999]


def test_semi_join_with_outlier_key_avoids_full_scan(spark, store):
    store.table("log").write(
        spark.range(0, 400_000, 1, 1).selectExpr("id * 7 % 400000 AS position_id")
    )
    keys_df = spark.range(399_990, 400_000).union(spark.range(5, 6)).toDF("position_id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = semi_join_keys(store.table("log").read(), keys_df)
        assert (
            len(matched_df.collect()) == 11 and count_scanned_rows(matched_df) <= 45_000
        )


def test_max_files_per_batch_splits_feed_into_micro_batches(feed, store):
    for ticket in range(4):
        write_feed_file(feed, HISTORY_DEALS, [{"ticket": ticket}], first_seq=ticket)
    await_all(
        history.start_history_updates(
            replace(feed, max_files_per_batch=2), store, ["history_deals"]
        )
    )
    assert values(UpdateLog(store).read(), "rows_written") == [2, 2]


def test_empty_feed_produces_empty_table(feed, store):
    for _ in range(2):
        write_feed_file(feed, RATES, [])
        await_all([gaps.start_rate_gaps(feed.stream(RATES), store)])
    assert gaps.read_current_gaps(store).isEmpty()


def test_permanent_error_is_not_retried(feed, store):
    write_feed_file(feed, RATES, [{"symbol": "A"}])
    query = start_stream(
        feed.stream(RATES),
        store,
        "broken",
        lambda batch_df: batch_df.select("absent"),
        keep_going=True,
    )
    with pytest.raises(StreamingQueryException, match="absent"):
        query.awaitTermination(60)


@pytest.mark.parametrize("failing_write", [1, 2])
def test_partially_applied_correction_completes_on_restart(
    feed, store, fail_once, failing_write
):
    def run_stream():
        await_all([positions.start_positions(feed.stream(HISTORY_DEALS), store)])

    write_feed_file(
        feed, HISTORY_DEALS, [{"ticket": 1, "position_id": 5, "type": 0, "entry": 1}]
    )
    run_stream()
    write_feed_file(
        feed,
        HISTORY_DEALS,
        [{"ticket": 1, "position_id": 6, "type": 0, "entry": 1}],
        first_seq=2,
    )
    fail_once(failing_write)
    with pytest.raises(StreamingQueryException, match="storage is gone"):
        run_stream()
    run_stream()
    assert values(store.table(positions.POSITIONS).read(), "position_id") == [6]


def test_replayed_batch_is_not_counted_twice(feed, store, fail_once):
    write_feed_file(feed, TICKS, [{"symbol": "A", "time_msc": 1}] * 3)
    fail_once(1)
    with pytest.raises(StreamingQueryException):
        await_all([gauges.start_latest_quotes(feed.stream(TICKS), store)])
    await_all([gauges.start_latest_quotes(feed.stream(TICKS), store)])
    assert values(store.table(gauges.LATEST_QUOTES).read(), "rows_seen") == [3]


def test_running_query_logs_and_retries_transient_failure(
    feed, store, fail_once, caplog
):
    write_feed_file(feed, HISTORY_DEALS, [{"ticket": 1}])
    fail_once(1)
    (query,) = history.start_history_updates(
        feed, store, ["history_deals"], interval_seconds=0.2, keep_going=True
    )
    try:
        query.processAllAvailable()
        write_feed_file(feed, HISTORY_DEALS, [{"ticket": 2}], first_seq=2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.table("history_deals").read(), "ticket") == [1, 2]
    assert collect_sorted_tuples(
        UpdateLog(store).totals(), "updates", "failures", "rows_written"
    ) == [(3, 1, 2)]
    assert "will be tried again" in caplog.text
