import pytest

from tests.support import NAN, at, make_dataset_df, collect_sorted_tuples, values
from tradelake import MissingDataError
from tradelake.datasets import RATES, SYMBOLS
from tradelake.operators import series


def bars(symbol: str, timeframe: int, minutes: list[int], login: int = 1) -> list[dict]:
    common_fields = {"symbol": symbol, "timeframe": timeframe, "login": login}
    return [
        {**common_fields, "time": at(minutes=minute), "close": minute}
        for minute in minutes
    ]


@pytest.fixture
def rates(spark):
    rows = (
        bars("EURUSD", 1, [1, 2, 3, 4, 4])
        + bars("EURUSD", 16385, [0])
        + bars("GBPUSD", 1, [7, 8])
    )
    return make_dataset_df(spark, RATES, rows)


def test_closed_bars_drops_all_versions_of_forming_bar(rates):
    assert values(series.closed_bars(rates), "close") == [1, 2, 3, 7]


@pytest.mark.parametrize(
    ("start_position", "closes"), [(0, [2, 3]), (1, [2, 3]), (2, [1, 2])]
)
def test_latest_closed_bars_are_numbered_oldest_first(rates, start_position, closes):
    closed_df = series.latest_closed_bars(
        rates.drop("login"), 2, start_position
    ).rows.filter("symbol = 'EURUSD'")
    assert collect_sorted_tuples(closed_df, "bar_number", "close", "granularity") == [
        (1, closes[0], "M1"),
        (2, closes[1], "M1"),
    ]


def test_series_without_closed_bars_are_reported(rates):
    assert collect_sorted_tuples(series.latest_closed_bars(rates, 2).skipped) == [
        ("EURUSD", 16385)
    ]
    with pytest.raises(MissingDataError, match="EURUSD/16385"):
        series.latest_closed_bars(rates, 2, strict=True)
    for count, start_position in ((0, 0), (1, -1)):
        with pytest.raises(ValueError):
            series.latest_closed_bars(rates, count, start_position)


def test_shared_series_uses_only_bars_from_last_account(spark):
    shared_df = make_dataset_df(
        spark,
        RATES,
        bars("A", 1, [2, 3], login=9) + bars("A", 1, [1, 2, 3, 4, 5], login=1),
    )
    assert collect_sorted_tuples(
        series.select_account_per_series(shared_df), "login", "close"
    ) == [(9, 2), (9, 3)]
    assert collect_sorted_tuples(
        series.latest_closed_bars(shared_df, 10).rows, "login", "close"
    ) == [(9, 2)]


def test_load_series_reports_missing_series(rates):
    series_df = series.load_series(rates, ["GBPUSD"], ["m1", 16385], count=1)
    assert collect_sorted_tuples(series_df, "granularity", "bar_number", "close") == [
        ("H1", 0, None),
        ("M1", 1, 8),
    ]
    with pytest.raises(MissingDataError, match="GBPUSD/16385"):
        series.load_series(rates, ["GBPUSD"], ["M1", "H1"], 1, strict=True)


@pytest.mark.parametrize(
    ("symbols", "timeframes", "count"),
    [(["A", "A"], [1], 1), (["A"], ["M1", 1], 1), (["A"], ["M7"], 1), (["A"], [1], 0)],
)
def test_load_series_rejects_invalid_arguments(rates, symbols, timeframes, count):
    with pytest.raises(ValueError):
        series.load_series(rates, symbols, timeframes, count)


def test_series_name_includes_granularity_only_for_symbols_with_multiple_timeframes(
    rates,
):
    catalog_df = series.series_catalog(rates)
    assert collect_sorted_tuples(catalog_df, "series_name", "bar_count") == [
        ("rate_EURUSD__H1_16385", 1),
        ("rate_EURUSD__M1_1", 4),
        ("rate_GBPUSD__1", 2),
    ]
    resolved_df = series.resolve_series(catalog_df, ["EURUSD", "GBPUSD"], ["H1"])
    assert collect_sorted_tuples(resolved_df, "series_name", "exists") == [
        ("rate_EURUSD__H1_16385", True),
        ("rate_GBPUSD__16385", False),
    ]
    with pytest.raises(MissingDataError, match="GBPUSD/16385"):
        series.resolve_series(catalog_df, "GBPUSD", ["H1"], require_existing=True)


def test_relative_spread_uses_metadata_as_of_bar_time(spark):
    points = [(2, 0.5), (2, 0.1), (4, NAN), (6, 0.2)]
    metadata_df = make_dataset_df(
        spark,
        SYMBOLS,
        [{"symbol": "A", "time": at(minutes=m), "point": p} for m, p in points],
    )
    rates_df = make_dataset_df(
        spark,
        RATES,
        [{**bar, "spread": 10, "close": 2.0} for bar in bars("A", 1, [1, 2, 5, 6_000])],
    )
    spreads = collect_sorted_tuples(
        series.relative_spreads(rates_df, metadata_df), "time", "relative_spread"
    )
    assert [spread for _, spread in spreads] == [None, 0.5, None, 1.0]
