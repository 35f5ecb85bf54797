import math
import random
from functools import reduce
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    BASE_EPOCH_SECONDS,
    NAN,
    at,
    make_dataset_df,
    frame,
    count_shuffled_rows,
    settings,
    collect_sorted_tuples,
    values,
)
from tradelake import SchemaError
from tradelake.datasets import RATES, TICKS
from tradelake.functions.timeframes import STANDARD_TIMEFRAMES
from tradelake.jobs.exports import export_stored_gaps
from tradelake.operators.gaps import (
    GAP_COLUMNS,
    find_gaps,
    rate_gap_report,
    rebuild_missing_bars,
    with_tick_counts,
)


def bars(
    seconds: list[float], symbol: str | None = "EURUSD", timeframe: int = 1
) -> list[dict]:
    return [
        {"symbol": symbol, "timeframe": timeframe, "time": at(seconds=second)}
        for second in seconds
    ]


@pytest.mark.parametrize(
    ("seconds", "min_gap", "expected"),
    [
        ([0, 60, 180], 1, [(120, 120, 1)]),
        ([0, 60], 1, []),
        ([0, 0], 1, []),
        ([0, 120], 2, []),
        ([0, 60.9], 1, []),
        ([0, 90], 1, [(60, 30, 1)]),
        ([0, 86_400 * 400], 1, [(60, 86_400 * 400 - 60, 575_999)]),
    ],
)
def test_find_gaps(spark, seconds, min_gap, expected):
    gaps = find_gaps(make_dataset_df(spark, RATES, bars(seconds)), 60, min_gap)
    assert collect_sorted_tuples(gaps, *GAP_COLUMNS) == [
        (at(seconds=start), at(seconds=end), n) for start, end, n in expected
    ]


@pytest.mark.parametrize(("interval", "min_gap"), [(1, 1), (60, 1), (7, 5)])
def test_find_gaps_matches_sequential_scan(spark, interval, min_gap):
    rng = random.Random(interval)
    seconds = [rng.randrange(-200_000, 200_000) / 4 for _ in range(3_000)]
    missing_counts = [
        (prev_time, math.ceil(int(next_time - prev_time) / interval) - 1)
        for prev_time, next_time in pairwise(sorted(seconds))
    ]
    gaps = find_gaps(
        make_dataset_df(spark, RATES, bars(seconds, symbol=None)), interval, min_gap
    )
    expected = [
        (at(seconds=prev_time + interval), count)
        for prev_time, count in missing_counts
        if count >= min_gap
    ]
    assert collect_sorted_tuples(gaps, "gap_start", "missing_intervals") == expected


def test_gaps_are_detected_per_series(spark):
    rates = make_dataset_df(
        spark, RATES, bars([0, 120]) + bars([60], "GBPUSD") + bars([60], timeframe=5)
    )
    assert collect_sorted_tuples(find_gaps(rates, 60), "symbol", "timeframe") == [
        ("EURUSD", 1)
    ]


def test_table_without_series_keys_is_treated_as_single_series(spark):
    closes = frame(
        spark,
        "time bigint, close double",
        [(BASE_EPOCH_SECONDS, 1), (BASE_EPOCH_SECONDS + 120, 1), (None, 1)],
    )
    assert collect_sorted_tuples(find_gaps(closes, 60), *GAP_COLUMNS) == [
        (at(minutes=1), at(minutes=1), 1)
    ]
    for interval, min_gap in ((0, 1), (60, 0)):
        with pytest.raises(ValueError, match="must be positive"):
            find_gaps(closes, interval, min_gap)
    for column in ("time", "close"):
        with pytest.raises(SchemaError):
            find_gaps(closes.drop(column), 60)


def test_gap_report_uses_per_series_interval(spark):
    rates = make_dataset_df(
        spark,
        RATES,
        [bar for code in (1, 5, 49153) for bar in bars([0, 600], timeframe=code)],
    )
    gaps, skipped = rate_gap_report(rates)
    assert collect_sorted_tuples(gaps, "series_name", "missing_intervals") == [
        ("rate_EURUSD__M1_1", 9),
        ("rate_EURUSD__M5_5", 1),
    ]
    assert collect_sorted_tuples(skipped) == [("rate_EURUSD__MN1_49153",)]
    gaps, skipped = rate_gap_report(
        rates, names=["rate_EURUSD__MN1_49153"], interval_seconds=200
    )
    assert (
        collect_sorted_tuples(gaps, "granularity_seconds", "missing_intervals")
        == [(200, 2)]
        and skipped.isEmpty()
    )


def test_empty_report_is_exported_with_all_columns(spark, store, tmp_path, caplog):
    store.table("rates").write(
        make_dataset_df(spark, RATES, bars([0, 60]) + bars([0], "ODD", 45))
    )
    paths_before = sorted(store.path.rglob("*"))
    assert export_stored_gaps(store, tmp_path / "gaps.csv").isEmpty()
    (part_file,) = (tmp_path / "gaps.csv").glob("part-*")
    assert part_file.read_text().startswith(
        "series_name,symbol,timeframe,granularity,granularity_seconds,gap_start"
    )
    assert "rate_ODD__45" in caplog.text
    assert sorted(store.path.rglob("*")) == paths_before


def test_interval_column_finds_same_gaps_as_fixed_intervals(spark):
    rng = random.Random(5)
    rows = [{}, {"symbol": "UNTIMED", "timeframe": 1}, {"symbol": "", "timeframe": 1}]
    intervals = {1: 60, 16385: 3_600, 16408: 86_400, 32769: 604_800}
    for symbol in ("EURUSD", "", None):
        for code, interval in intervals.items():
            steps = [
                0,
                0.5,
                interval - 1,
                *[interval] * 6,
                interval + 0.5,
                interval + 1,
                2 * interval,
                700_000,
            ]
            start = 0 if symbol else -BASE_EPOCH_SECONDS - 5 * interval
            rows += bars(
                list(accumulate(rng.choices(steps, k=80), initial=start)), symbol, code
            )
    rng.shuffle(rows)
    rates = make_dataset_df(
        spark, RATES, rows + bars([0, 9e6], timeframe=49153)
    ).repartition(3)
    fixed_interval_gaps = [
        find_gaps(rates.filter(f"timeframe = {code}"), interval)
        for code, interval in intervals.items()
    ]
    interval_column = STANDARD_TIMEFRAMES.seconds()
    assert (
        collect_sorted_tuples(find_gaps(rates, interval_column))
        == collect_sorted_tuples(reduce(DataFrame.union, fixed_interval_gaps))
        != []
    )
    assert collect_sorted_tuples(find_gaps(rates.limit(0), interval_column)) == []


def test_contiguous_bars_are_aggregated_before_shuffle(spark):
    rates = make_dataset_df(
        spark, RATES, bars([minute * 60 for minute in range(20_000) if minute != 77])
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        gaps = find_gaps(rates, STANDARD_TIMEFRAMES.seconds())
        assert [gap.gap_start for gap in gaps.collect()] == [at(minutes=77)]
        assert 0 < count_shuffled_rows(gaps) < 1_000


def test_tick_count_includes_gap_start_and_excludes_next_bar(spark):
    gaps = find_gaps(
        make_dataset_df(
            spark, RATES, bars([0, 7_200, 7_320]) + bars([0, 120], "QUIET")
        ),
        60,
    )
    offsets_ms = [59_999, 60_000, 60_000, 3_600_000, 7_199_999, 7_200_000, 7_260_000]
    ticks = make_dataset_df(
        spark,
        TICKS,
        [
            {"symbol": "EURUSD", "time_msc": BASE_EPOCH_SECONDS * 1_000 + offset}
            for offset in offsets_ms
        ],
    )
    assert values(with_tick_counts(gaps, ticks), "tick_count") == [0, 1, 3]


def test_rebuilds_only_missing_bars_from_deduplicated_valid_bids(spark):
    bids = [
        (30, 9.0),
        (60, 2.0),
        (70, 8.0),
        (70, 3.0),
        (80, NAN),
        (119, 1.0),
        (130, 0.0),
        (250, 9.0),
    ]
    rows = [
        {
            "symbol": "EURUSD",
            "time_msc": (BASE_EPOCH_SECONDS + second) * 1_000,
            "bid": bid,
        }
        for second, bid in bids
    ]
    rates = make_dataset_df(spark, RATES, bars([0, 180]))
    ticks = make_dataset_df(spark, TICKS, rows)
    assert collect_sorted_tuples(rebuild_missing_bars(rates, ticks)) == [
        ("EURUSD", 1, at(minutes=1), 2.0, 3.0, 1.0, 1.0, 3)
    ]
    for timeframe in ("W1", "MN1"):
        with pytest.raises(ValueError, match="longer than a day"):
            rebuild_missing_bars(rates, ticks, timeframe)


def test_intervals_covered_by_unaligned_bars_are_not_rebuilt(spark):
    rows = [
        {
            "symbol": "EURUSD",
            "time_msc": (BASE_EPOCH_SECONDS + second) * 1_000,
            "bid": 1.0,
        }
        for second in range(400)
    ]
    rates = make_dataset_df(spark, RATES, bars([30, 90, 150, 390]))
    assert values(
        rebuild_missing_bars(rates, make_dataset_df(spark, TICKS, rows)), "time"
    ) == [at(minutes=4), at(minutes=5)]
