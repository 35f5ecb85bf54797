import pytest

from tests.support import (
    BASE_EPOCH_SECONDS,
    at,
    make_dataset_df,
    collect_sorted_tuples,
    values,
)
from tradelake.datasets import CLOCK_POLLS
from tradelake.operators import clock
from tradelake.operators.clock_cache import (
    CachePolicy,
    compute_cache_states,
    aggregate_evidence_by_second,
    normalize_with_cache,
)

UTC_2, UTC_3 = 7_200, 10_800


def make_poll(
    second: float,
    offset: float | None,
    phase: str = "live",
    symbol: str = "A",
    **overrides,
) -> dict:
    """Build a poll record at ``second`` with a tick timestamp ``offset`` seconds ahead of the host clock."""
    timestamp = None if offset is None else BASE_EPOCH_SECONDS + second + offset
    tick = {
        "time": timestamp and int(timestamp),
        "time_msc": timestamp and round(timestamp * 1_000),
        "bid": 1.0,
    }
    metadata = {
        "server": "Demo",
        "attempt_id": 1,
        "phase": phase,
        "symbol": symbol,
        "host_time": at(seconds=second),
    }
    return {**metadata, **tick, **overrides}


def make_calibration_attempt(
    *offsets: float | None, symbol: str = "A", **overrides
) -> list[dict]:
    return [
        make_poll(second, offset, "calibrate", symbol, **overrides)
        for second, offset in enumerate(offsets)
    ]


def make_polls_df(spark, rows: list[dict]):
    return make_dataset_df(
        spark, CLOCK_POLLS, [{"poll_seq": seq, **row} for seq, row in enumerate(rows)]
    )


CALIBRATION = make_calibration_attempt(UTC_3, UTC_3, UTC_3)

CALIBRATION_CASES = [
    (CALIBRATION, ("calibrated", UTC_3, 2, "A")),
    (make_calibration_attempt(0, -1, -2), ("not_advancing", None, 0, "")),
    (
        make_calibration_attempt(0, -1, -2, symbol="CLOSED") + CALIBRATION,
        ("calibrated", UTC_3, 2, "A"),
    ),
    (
        make_calibration_attempt(UTC_2, UTC_2, symbol="b")
        + make_calibration_attempt(UTC_3, UTC_3),
        ("offset_disagreement", None, 2, "A,b"),
    ),
    (make_calibration_attempt(0, 600), ("unstable_offset", None, 0, "")),
    (make_calibration_attempt(0, 600, 57_600), ("implausible_offset", None, 0, "")),
    (
        make_calibration_attempt(UTC_3, None, UTC_3),
        ("insufficient_agreement", None, 1, "A"),
    ),
    (
        make_calibration_attempt(UTC_3, UTC_3, UTC_3, bid=0.0),
        ("not_advancing", None, 0, ""),
    ),
    (make_calibration_attempt(None, None), ("no_live_tick", None, 0, "")),
    (make_calibration_attempt(0, 5, -6), ("calibrated", 0, 2, "A")),
    (make_calibration_attempt(0, 5.001, -6.001), ("unstable_offset", None, 0, "")),
]


def test_calibration_returns_status_and_offset_per_attempt(spark):
    rows = [
        {**row, "attempt_id": n}
        for n, (polls, _) in enumerate(CALIBRATION_CASES)
        for row in polls
    ]
    columns = (
        "attempt_id",
        "status",
        "offset_seconds",
        "sample_count",
        "evidence_symbols",
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            clock.calibrate(make_polls_df(spark, rows)), *columns
        )
    ] == [expected for _, expected in CALIBRATION_CASES]


def test_failed_attempt_retains_last_sample(spark):
    failed_attempt = clock.calibrate(
        make_polls_df(spark, make_calibration_attempt(0, 600, 700, 699))
    ).first()
    assert (
        failed_attempt.last_sample.raw_offset_seconds,
        failed_attempt.last_sample.reason,
    ) == (700, "unstable_offset")


def test_calibration_enforces_min_agreeing_samples(spark):
    assert values(
        clock.calibrate(make_polls_df(spark, CALIBRATION), min_agreeing=3), "status"
    ) == ["insufficient_agreement"]
    with pytest.raises(ValueError, match="at least 2"):
        clock.calibrate(make_polls_df(spark, CALIBRATION), min_agreeing=1)


def test_future_dated_ticks_have_null_utc_time(spark):
    live_polls = [
        make_poll(10, UTC_3 - 9_000),
        make_poll(20, UTC_3 + 120),
        make_poll(30, UTC_3 + 121),
        make_poll(40, UTC_3, attempt_id=2),
    ]
    polls_df = make_polls_df(
        spark, [*CALIBRATION, *live_polls, make_poll(50, UTC_3, time=2**63 - 1)]
    )
    times = [
        time
        for _, time in collect_sorted_tuples(
            clock.normalize_ticks(polls_df, clock.calibrate(polls_df)),
            "poll_seq",
            "time_utc",
        )
    ]
    assert times == [at(seconds=-8_990), at(seconds=140), None, None, None]


INVALIDATION_CASES = {
    "confirmed": ([make_poll(300, UTC_3), make_poll(600, UTC_3 - 250)], None),
    "an hour back": ([make_poll(300, UTC_3), make_poll(600, UTC_2)], 600),
    "drifting ahead": ([make_poll(300, UTC_3 + 6)], 300),
    "one long delay": ([make_poll(1_500, UTC_3 - 1_200)], None),
    "delay carried over": (
        [make_poll(1_500, UTC_3 - 1_200), make_poll(1_510, UTC_3 - 1_100)],
        None,
    ),
    "half an hour back, once": (
        [make_poll(2_000, UTC_3 - 1_800), make_poll(2_300, UTC_3)],
        None,
    ),
    "half an hour back, twice": (
        [make_poll(2_000, UTC_3 - 1_800), make_poll(2_300, UTC_3 - 1_800)],
        2_300,
    ),
    "twice but not in a row": (
        [
            make_poll(2_000, UTC_3 - 1_800),
            make_poll(2_100, None),
            make_poll(2_300, UTC_3 - 1_800),
        ],
        None,
    ),
}


def test_cached_offset_invalidation(spark):
    rows = [
        {**row, "server": name}
        for name, (live_polls, _) in INVALIDATION_CASES.items()
        for row in CALIBRATION + live_polls
    ]
    invalidation_times = dict(
        collect_sorted_tuples(
            clock.revalidate_offsets(make_polls_df(spark, rows)), "server", "refuted_at"
        )
    )
    assert invalidation_times == {
        name: second and at(seconds=second)
        for name, (_, second) in INVALIDATION_CASES.items()
    }


CACHE_SCENARIOS = {
    "steady": [(302, UTC_3, UTC_3), (602, UTC_3 - 100, UTC_3)],
    "expires and recalibrates": [
        (21_601, UTC_3, UTC_3),
        (21_602, UTC_3, None),
        (21_603, UTC_3, UTC_3),
    ],
    "suspended until the recheck": [
        (100, UTC_2, None),
        (301, UTC_2, None),
        (302, UTC_2, None),
        (303, UTC_2, UTC_2),
    ],
    "refuted at once from the future": [
        (10, UTC_3 + 3_600, None),
        (11, UTC_3 + 3_600, UTC_3 + 3_600),
    ],
    "pauses after disagreement": [
        (302, 0, None),
        (303, UTC_2, None),
        (304, 0, None),
        (333, 0, None),
        (334, 0, 0),
    ],
    "drifting clock stays uncalibrated": [
        (302, UTC_3 + 60, None),
        (602, UTC_3 + 70, None),
    ],
}


def test_cached_offset_lifecycle(spark):
    rows = [
        {**row, "server": name}
        for name, scenario in CACHE_SCENARIOS.items()
        for row in CALIBRATION
        + [make_poll(second, offset) for second, offset, _ in scenario]
    ]
    polls_df = make_polls_df(spark, rows)
    ticks_df = normalize_with_cache(
        polls_df, compute_cache_states(aggregate_evidence_by_second(polls_df))
    )
    expected = [
        (name, at(seconds=second), applied_offset)
        for name, scenario in CACHE_SCENARIOS.items()
        for second, _, applied_offset in scenario
    ]
    assert collect_sorted_tuples(
        ticks_df, "server", "host_time", "offset_seconds"
    ) == sorted(expected)


def test_utc_times_are_correct_or_null_across_clock_changes(spark):
    dst_end = 30_000
    dst_start = 60_000
    seconds = range(0, 90_000, 20)
    live_polls = [
        make_poll(second, UTC_2 if dst_end <= second < dst_start else UTC_3)
        for second in seconds
    ]
    stale_polls = [
        make_poll(second + 1, UTC_2 - second, symbol="CLOSED")
        for second in seconds[::7]
    ]
    empty_polls = [make_poll(second + 2, None) for second in seconds[::11]]
    polls_df = make_polls_df(spark, live_polls + stale_polls + empty_polls)
    ticks_df = normalize_with_cache(
        polls_df, compute_cache_states(aggregate_evidence_by_second(polls_df))
    ).filter("symbol = 'A' AND raw_time > 0")
    times = collect_sorted_tuples(ticks_df, "host_time", "time_utc")
    assert len(times) == len(seconds) and all(
        time_utc in (None, host_time) for host_time, time_utc in times
    )
    initial_calibration = [0, 20]
    awaiting_recheck = range(dst_end, 30_061, 20)
    cache_expirations = [21_640, 51_680, 81_620]
    expected_null_seconds = sorted(
        [*initial_calibration, *awaiting_recheck, dst_start, *cache_expirations]
    )
    assert [host_time for host_time, time_utc in times if time_utc is None] == [
        at(seconds=second) for second in expected_null_seconds
    ]


@pytest.mark.parametrize(
    "policy", [CachePolicy(min_agreeing=1), CachePolicy(recheck_seconds=0)]
)
def test_rejects_invalid_cache_policy(spark, policy):
    with pytest.raises(ValueError):
        compute_cache_states(
            aggregate_evidence_by_second(make_polls_df(spark, CALIBRATION)), policy
        )
