import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    BASE_EPOCH_SECONDS,
    at,
    make_dataset_df,
    frame,
    physical_plan,
    count_scanned_rows,
    settings,
    collect_sorted_tuples,
    values,
)
from tradelake import Feed, MissingDataError, SchemaError
from tradelake.datasets import HISTORY_DEALS, HISTORY_ORDERS, RATES, TICKS
from tradelake.functions.times import from_epoch
from tradelake.operators import scans
from tradelake.operators.selection import filter_by_criteria


@pytest.fixture
def rates(spark):
    closes = [(0, 1.0), (1, 1.1), (2, 1.2), (5, 1.5), (1, 9.9)]
    bars = [
        {"symbol": "A", "timeframe": 1, "time": at(minutes=minute), "close": close}
        for minute, close in closes
    ]
    return make_dataset_df(
        spark,
        RATES,
        [*bars, {"symbol": "B", "timeframe": 5, "time": at(), "close": 2.0}],
    )


@pytest.fixture
def ticks(spark):
    events = [
        ("A", 0, 2),
        ("A", 50, 8),
        ("A", 100, 2),
        ("A", 110, None),
        ("A", 50, 4),
        ("STOPPED", -9_000, 2),
    ]
    rows = [
        {"symbol": s, "time": at(seconds=t), "time_msc": t * 1_000, "flags": flags}
        for s, t, flags in events
    ]
    return make_dataset_df(spark, TICKS, rows)


def test_range_bounds_are_inclusive(rates):
    assert values(
        scans.rates_range(rates, 1, at(minutes=1), at(minutes=2), ["A"]), "close"
    ) == [1.2, 9.9]


def test_range_over_epoch_seconds_respects_fractional_bounds(spark):
    orders_df = make_dataset_df(
        spark,
        HISTORY_ORDERS,
        [{"ticket": n, "time_setup": BASE_EPOCH_SECONDS + n} for n in range(4)],
    )
    assert values(
        scans.scan_range(orders_df, HISTORY_ORDERS, at(seconds=0.5), at(seconds=2.5)),
        "ticket",
    ) == [1, 2]


def test_symbol_filter_applies_to_latest_deal_version(spark):
    deals_df = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [{"ticket": 1, "symbol": symbol, "time": at()} for symbol in "AB"],
    )
    assert scans.scan_range(deals_df, HISTORY_DEALS, at(), at(), "A").isEmpty()


def test_range_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    bars_df = scans.rates_range(
        Feed(spark, data_root / "sf0.001").read(RATES),
        1,
        "2025-03-04",
        "2025-03-05",
        "A",
    )
    scan = physical_plan(bars_df.select("close")).split("PushedFilters")[1]
    assert all(
        predicate in scan
        for predicate in (
            "EqualTo(timeframe,1)",
            "EqualTo(symbol,A)",
            "GreaterThanOrEqual(time",
        )
    )
    assert "tick_volume" not in scan


@pytest.mark.usefixtures("no_broadcasts")
def test_narrow_range_scans_few_full_tick_rows(spark, feed):
    columns = {
        "symbol": lit("A"),
        "time": from_epoch("id"),
        "time_msc": col("id") * 1_000,
    }
    spark.range(0, 400_000, 1, 1).withColumns(columns).write.parquet(feed.path(TICKS))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ticks_df = scans.ticks_range(
            feed.read(TICKS), "1970-01-02T00:00", "1970-01-02T00:01"
        )
        assert len(ticks_df.collect()) == 61 and count_scanned_rows(ticks_df) <= 40_000


def test_bar_versions_are_deduplicated_before_ranking(rates):
    assert collect_sorted_tuples(
        scans.rates_from(rates, at(minutes=1), 2), "bar_number", "close"
    ) == [(1, 9.9), (2, 1.2)]
    assert collect_sorted_tuples(
        scans.latest_rates(rates, 2, start_position=1), "bar_position", "close"
    ) == [(1, 1.2), (2, 9.9)]
    assert values(
        scans.latest_rates(rates, 1, symbols=["A", "B"], timeframes=[5]), "close"
    ) == [2.0]


@pytest.mark.parametrize(
    "arguments",
    [
        {"count": 0},
        {"start_position": -1},
        {"symbols": []},
        {"symbols": [" "]},
        {"timeframes": []},
    ],
)
def test_latest_rates_rejects_invalid_arguments(rates, arguments):
    with pytest.raises(ValueError):
        scans.latest_rates(rates, **{"count": 1, **arguments})


def test_flags_filter_applies_to_latest_tick_version(ticks):
    assert values(scans.ticks_from(ticks, at(), 2, "INFO"), "time_msc") == [0, 50_000]
    assert scans.ticks_from(ticks, at(), 2, "TRADE").isEmpty()
    assert scans.ticks_range(ticks, at(), at(seconds=110)).count() == 4


@pytest.mark.parametrize(
    ("arguments", "seconds"),
    [
        ({"count": 0}, [-9_000, 50, 100, 110]),
        ({"count": 2}, [-9_000, 100, 110]),
        ({"flags": 2, "symbols": "A"}, [100]),
        ({"end": at(seconds=60)}, [0, 50]),
    ],
)
def test_recent_ticks_window_end_defaults_to_latest_tick_per_symbol(
    ticks, arguments, seconds
):
    assert values(scans.recent_ticks(ticks, 60, **arguments), "time_msc") == [
        second * 1_000 for second in seconds
    ]


def test_recent_deals_requires_exactly_one_positive_duration(spark):
    deals_df = make_dataset_df(
        spark,
        HISTORY_DEALS,
        [{"ticket": hour, "time": at(hours=hour)} for hour in range(4)],
    )
    assert values(scans.recent_deals(deals_df, hours=1, end=at(hours=2)), "ticket") == [
        1,
        2,
    ]
    assert values(
        scans.recent_deals(deals_df, seconds=1, end=at(hours=2)), "ticket"
    ) == [2]
    assert scans.recent_deals(deals_df, hours=1).isEmpty()
    for invalid_kwargs in (
        {},
        {"hours": 1, "seconds": 1},
        {"hours": 0},
        {"seconds": -1},
    ):
        with pytest.raises(ValueError):
            scans.recent_deals(deals_df, **invalid_kwargs)


def test_get_latest_prices_orders_by_parsed_timestamp(spark):
    prices_df = frame(
        spark,
        "time string, close double",
        [("Jan 1 2024", 1.0), ("2024-01-02", 2.0), ("1704240000", 3.0)],
    )
    assert collect_sorted_tuples(
        scans.get_latest_prices(prices_df, 2), "row_position", "close"
    ) == [(1, 2.0), (2, 3.0)]
    assert collect_sorted_tuples(
        scans.get_latest_prices(prices_df), "row_position", "close"
    ) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    with pytest.raises(MissingDataError):
        scans.get_latest_prices(prices_df.limit(0), 2)
    with pytest.raises(MissingDataError, match="unreadable times: soon"):
        scans.get_latest_prices(prices_df.replace("2024-01-02", "soon"), 2, strict=True)
    with pytest.raises(SchemaError, match="both bid and ask"):
        scans.get_latest_prices(prices_df.withColumnRenamed("close", "bid"), 2)


def test_filter_by_criteria_combines_filters_and_returns_empty_without_magic_column(
    spark,
):
    schema = "ticket bigint, symbol string, position_id bigint, magic bigint"
    df = frame(
        spark,
        schema,
        [(1, "EURUSD", 10, 7), (2, "EURUSD", 20, None), (3, "JP225", 10, 7)],
    )
    assert values(filter_by_criteria(df, group="*USD*", magic=7), "ticket") == [1]
    assert values(
        filter_by_criteria(df, symbols="JP225", tickets=[1, 3], position_id=10),
        "ticket",
    ) == [3]
    assert filter_by_criteria(df.drop("magic"), magic=7).isEmpty()


def test_ticks_from_returns_requested_count_when_corrections_exclude_early_ticks(spark):
    def make_ticks(symbol: str, times_ms: range, flags: int) -> list[dict]:
        return [
            {"symbol": symbol, "time": at(), "time_msc": time_ms, "flags": flags}
            for time_ms in times_ms
        ]

    ticks_df = make_dataset_df(
        spark,
        TICKS,
        make_ticks("A", range(50), 2)
        + make_ticks("B", range(50), 2)
        + make_ticks("A", range(1, 40), 8),
    )
    actual = collect_sorted_tuples(
        scans.ticks_from(ticks_df, at(), 3, "INFO"), "symbol", "time_msc"
    )
    assert actual == [("A", 0), ("A", 40), ("A", 41), ("B", 0), ("B", 1), ("B", 2)]
